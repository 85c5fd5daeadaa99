"""Tests that every plan is documented and the README example runs."""

import re
from pathlib import Path

from rosterline import plans
from rosterline.sinks.warehouse import Warehouse
from tests.made_up import make_envelope

ROOT = Path(__file__).parent.parent


def test_every_plan_is_documented():
    documented_names = set(
        re.findall(r"`(\w+)`", (ROOT / "docs" / "plans.md").read_text(encoding="utf-8"))
    )
    assert set(plans.catalog()) <= documented_names


def test_readme_example_runs(spark, tmp_path):
    # Both documents are synthetic test data.
    documents = {
        "raw": make_envelope("a@x"),
        "raw_orders": '{"results": [{"id": 7, "buyer": {"email": "a@x"}}]}',
    }
    for zone, text in documents.items():
        (tmp_path / zone).mkdir()
        (tmp_path / zone / "first.json").write_text(text)

    (example,) = re.findall(
        r"```python\n(.*?)```",
        (ROOT / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )
    exec(example, {"spark": spark, "root": tmp_path})

    assert Warehouse(spark, f"{tmp_path}/tables").read("orders").collect() == [
        (7, "a@x")
    ]
