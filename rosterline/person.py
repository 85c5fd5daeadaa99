"""The person data model: its nested schema, 34 flattened columns and four target tables."""

from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

from rosterline.model import RecordModel
from rosterline.schemas import get_leaf_types

_TEXT, _INT = StringType(), IntegerType()


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Schema of a single record as returned by the profile service.
PERSON_SCHEMA = _struct_type(
    gender=_TEXT,
    name=_struct_type(title=_TEXT, first=_TEXT, last=_TEXT),
    location=_struct_type(
        street=_struct_type(number=_INT, name=_TEXT),
        city=_TEXT,
        state=_TEXT,
        country=_TEXT,
        postcode=_TEXT,
        coordinates=_struct_type(latitude=_TEXT, longitude=_TEXT),
        timezone=_struct_type(offset=_TEXT, description=_TEXT),
    ),
    email=_TEXT,
    login=_struct_type(
        uuid=_TEXT,
        username=_TEXT,
        password=_TEXT,
        salt=_TEXT,
        md5=_TEXT,
        sha1=_TEXT,
        sha256=_TEXT,
    ),
    dob=_struct_type(date=_TEXT, age=_INT),
    registered=_struct_type(date=_TEXT, age=_INT),
    phone=_TEXT,
    cell=_TEXT,
    id=_struct_type(name=_TEXT, value=_TEXT),
    picture=_struct_type(large=_TEXT, medium=_TEXT, thumbnail=_TEXT),
    nat=_TEXT,
)

# Sensitive keys whose values must not be stored outside the raw zone and the flat table.
SECRET_KEYS = frozenset({"password", "salt", "md5", "sha1", "sha256"})

# Column mappings for the four target tables: target column -> source expression on the flat table.
_TABLES = {
    "users": {
        "gender": "gender",
        "first_name": "name_first",
        "last_name": "name_last",
        "title": "name_title",
        "email": "email",
        "username": "login_username",
    },
    "addresses": {
        "street_name": "street_name",
        "street_number": "CAST(street_number AS STRING)",
        "city": "city",
        "state": "state",
        "country": "country",
        "postcode": "postcode",
    },
    "logins": {"username": "login_username"},
    "contacts": {"phone": "phone", "cell": "cell"},
}


def _flat_name(path: str) -> str:
    if path == "location.timezone.description":
        # Downstream consumers of the flat table depend on this column name, including the repeated prefix.
        return "timezone_timezone_description"
    return "_".join(
        key for key in path.split(".") if key not in ("location", "coordinates")
    )


PERSON = RecordModel(
    PERSON_SCHEMA,
    {_flat_name(path): path for path in get_leaf_types(PERSON_SCHEMA)},
    _TABLES,
)
