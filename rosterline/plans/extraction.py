"""Plans that run or report on API extraction. All except the live plan use recorded ``api_responses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.time import utc_date
from rosterline.jobs.extract import with_record_count, extract, read_failures
from rosterline.jobs.ingest import IngestJob
from rosterline.jobs.load import REJECTED_OBJECTS
from rosterline.operators.joins import count_by_key
from rosterline.person import PERSON
from rosterline.plans.workspace import create_scratch_warehouse
from rosterline.reports import fetching, losses
from rosterline.session import scratch_folder
from rosterline.sources import raw_zone
from rosterline.sources.dataset import Dataset
from rosterline.sources.service import LiveService, RecordedService, Service


def extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each request once, land the payloads by run date and return each request's outcome."""
    dataset = Dataset(spark, data_dir)
    outcomes = _run_extract(
        dataset.table("api_requests"),
        RecordedService(dataset.table("api_responses")),
        attempts=1,
    )
    return outcomes.select(
        "request_id", "outcome", "fetched_at", "run_date", "body_sha256"
    )


def extract_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract with one retry on failure, and return each request's attempt count and whether it landed."""
    dataset = Dataset(spark, data_dir)
    outcomes = _run_extract(
        dataset.table("api_requests"),
        RecordedService(dataset.table("api_responses")),
        attempts=2,
    )
    return outcomes.selectExpr(
        "request_id",
        "attempt AS attempts_made",
        "outcome = 'landed' AS landed",
        "fetched_at",
        "body_sha256",
    )


def live_api_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch 100 records from each request's URL over the network, land the responses and return the outcomes."""
    requests = with_record_count(Dataset(spark, data_dir).table("api_requests"))
    return _run_extract(requests, LiveService(), attempts=1).drop("attempt")


def daily_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and load over several runs, one of them interrupted, and return the stored counts per run date."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.table("api_requests").withColumn(
        "run_date", utc_date("scheduled_at")
    )
    warehouse = create_scratch_warehouse(spark)
    folder = scratch_folder(spark, "ingest")
    service = RecordedService(dataset.table("api_responses"))
    ingest = IngestJob(
        service,
        f"{folder}/raw",
        warehouse,
        f"{folder}/state",
        keys=["run_date"],
        retry_pause_seconds=0,
    )

    (cutoff,) = requests.selectExpr(
        "min(run_date) + CAST(datediff(max(run_date), min(run_date)) / 2 AS INT)"
    ).first()
    early_requests = requests.filter(F.col("run_date") <= cutoff)
    # The first run stops after extraction, the second resumes it, and the third processes the remaining dates.
    ingest.extract(early_requests)
    ingest.run(early_requests)
    ingest.run(requests)

    # The tables do not exist if every request failed, so provide a fallback schema.
    schema_template = requests.selectExpr("run_date", "'' AS username")
    count_inputs = {
        "requested": requests,
        "failed": read_failures(spark, ingest.failure_log),
        "landed": raw_zone.read_packed(spark, ingest.zone),
        "rejected": warehouse.read(REJECTED_OBJECTS, like=schema_template),
        **{
            f"{table}_rows": warehouse.read(table, like=schema_template)
            for table in PERSON.tables
        },
    }
    usernames = (
        count_inputs["logins_rows"].select("run_date", "username").dropna().distinct()
    )
    return count_by_key(count_inputs | {"usernames": usernames}, ["run_date"])


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, failures by type, retries and latency per day and host."""
    dataset = Dataset(spark, data_dir)
    return fetching.summarize_daily_health(
        dataset.table("api_requests"), dataset.documents("api_responses")
    )


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each host's outages (three or more consecutive failed attempts) and when it recovered."""
    dataset = Dataset(spark, data_dir)
    return fetching.detect_outages(
        dataset.table("api_requests"), dataset.documents("api_responses")
    )


def short_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful responses with fewer or more records than requested."""
    dataset = Dataset(spark, data_dir)
    return fetching.find_record_count_mismatches(
        dataset.table("api_requests"), dataset.documents("api_responses")
    )


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's median and tail latency, and report how often it exceeded the timeout."""
    dataset = Dataset(spark, data_dir)
    return fetching.estimate_wait_quantiles(
        dataset.table("api_requests"), dataset.table("api_responses")
    )


def record_losses_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records lost to failed requests, incomplete responses and rejected documents, per day and host."""
    dataset = Dataset(spark, data_dir)
    return losses.summarize_daily_losses(
        losses.compute_request_yields(
            dataset.table("api_requests"), dataset.documents("api_responses")
        )
    )


def make_up_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build backfill requests for exactly the records that were requested but never loaded."""
    dataset = Dataset(spark, data_dir)
    return losses.build_backfill_requests(
        losses.compute_request_yields(
            dataset.table("api_requests"), dataset.documents("api_responses")
        )
    )


def _run_extract(requests: DataFrame, service: Service, attempts: int) -> DataFrame:
    """Run an extract into a new raw zone, and read back one row per request from the zone and the failure log."""
    spark = requests.sparkSession
    folder = scratch_folder(spark, "extract")
    extract(
        requests,
        f"{folder}/raw",
        service,
        failure_log=f"{folder}/failed",
        attempts=attempts,
    )
    landed = raw_zone.read_packed(spark, f"{folder}/raw").selectExpr(
        "object_id AS request_id",
        "'landed' AS outcome",
        "attempt",
        "stored_at AS fetched_at",
        "run_date",
        "sha2(payload, 256) AS body_sha256",
    )
    failed = read_failures(spark, f"{folder}/failed").select(
        "request_id", "outcome", "attempt"
    )
    return landed.unionByName(failed, allowMissingColumns=True)
