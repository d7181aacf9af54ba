"""The tables' declared schemas.

Parquet hands every column back as nullable, so these objects, not ``DataFrame.schema``, say which
values are required and how long they may be.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MAX_TICKET_ID_LENGTH = 20
MAX_NAME_LENGTH = 128

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# The four dust figures of a month, and how their columns end in the station file.
PM_MEASURES = {
    "lowest": "lowest_pm25",
    "highest": "highest_pm25",
    "average": "average_pm25",
    "days_exceeding": "day_exceeding_month",
}


def _required_field(
    name: str, data_type: DataType, description: str, **metadata
) -> StructField:
    return StructField(name, data_type, False, {"description": description, **metadata})


def _texts(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _double_fields(*names: str) -> list[StructField]:
    return [StructField(name, DoubleType()) for name in names]


_AREA_NAME_METADATA = {"max_length": MAX_NAME_LENGTH, "ml_attr_type": "nominal"}

CLEAN_COMPLAINTS = StructType(
    [
        _required_field(
            "ticket_id",
            StringType(),
            "Key of the ticket",
            max_length=MAX_TICKET_ID_LENGTH,
        ),
        _required_field("complaint", StringType(), "What the citizen wrote"),
        _required_field(
            "timestamp", TimestampType(), "Last activity, or the time of posting"
        ),
        _required_field("image", StringType(), "Link to a photo of the problem"),
        _required_field(
            "image_after", StringType(), "Link to a photo taken after the repair"
        ),
        _required_field("latitude", DoubleType(), "Degrees north"),
        _required_field("longitude", DoubleType(), "Degrees east"),
        _required_field(
            "district", StringType(), "Name of the district", **_AREA_NAME_METADATA
        ),
        _required_field(
            "subdistrict",
            StringType(),
            "Name of the subdistrict",
            **_AREA_NAME_METADATA,
        ),
        _required_field(
            "categories", ArrayType(StringType()), "Kinds of problem, as listed"
        ),
        _required_field(
            "categories_idx", ArrayType(FloatType()), "Their numbers in the vocabulary"
        ),
    ]
)

# Unlike the cleaned export, the store also holds open complaints, which have no second photo yet.
COMPLAINT_STORE = StructType(
    [
        StructField(f.name, f.dataType, f.name == "image_after", f.metadata)
        for f in CLEAN_COMPLAINTS
    ]
)

LOCATED_QUEUE = StructType(
    [f for f in COMPLAINT_STORE if f.name not in ("categories", "categories_idx")]
)

UNTAGGED_QUEUE = StructType(
    [f for f in LOCATED_QUEUE if f.name not in ("district", "subdistrict")]
)

COMPLAINT_EXPORT = StructType(
    _texts(
        "ticket_id",
        "type",
        "comment",
        "photo",
        "photo_after",
        "coords",
        "district",
        "subdistrict",
        "state",
        "last_activity",
        "reported_at",
    )
)

SUBMISSIONS = StructType(
    [
        _required_field(
            "submission_id",
            LongType(),
            "Identifies a post however often it is delivered",
        ),
        _required_field("submitted_at", TimestampType(), "Time of posting"),
        *_texts("complaint", "image", "image_after"),
        *_double_fields("latitude", "longitude"),
    ]
)

LANDED_FILES = StructType(
    [
        _required_field("file_id", LongType(), "Key of the download"),
        _required_field("dataset", StringType(), "What was asked for"),
        _required_field("fetched_at", TimestampType(), "When it was asked for"),
        StructField("status", IntegerType()),
        *_texts("body"),
    ]
)

DISTRICT_PAGES = StructType(
    [
        _required_field("url", StringType(), "Key of the page"),
        _required_field(
            "is_index", BooleanType(), "Whether the page lists a town's districts"
        ),
        *_texts("html"),
    ]
)

_ROW_NO = _required_field("row_no", LongType(), "Place in the source file")

PM_STATIONS = StructType(
    [
        _ROW_NO,
        *_texts("id", "district_name"),
        *_texts(
            *(
                f"{month}_{suffix}"
                for month in MONTHS
                for suffix in PM_MEASURES.values()
            )
        ),
        *_texts("location"),
    ]
)

TRAFFIC_LIGHTS = StructType(
    [_ROW_NO, *_texts("location_traffic_light"), *_double_fields("lat", "long")]
)

BOUNDARIES = StructType(
    [
        _required_field(
            "feature_no",
            LongType(),
            "Place in the map file; the lowest wins an overlap",
        ),
        *_texts("sname", "dname", "geometry"),
    ]
)

DIM_DISTRICT = StructType(
    _texts(
        "district_name",
        "district_geocode",
        "district_english_name",
        "district_postal_code",
        "district_office_address",
    )
)

DIM_SUBDISTRICT = StructType(
    _texts(
        "subdistrict_name",
        "subdistrict_english_name",
        "subdistrict_area",
        "subdistrict_population_2566",
        "subdistrict_density_2566",
        "district_name",
        "district_english_name",
    )
)

MODEL_TERMS = StructType(
    [
        _required_field("output_no", LongType(), "Number of the model's output"),
        _required_field(
            "term", StringType(), "Piece of text; the empty one carries the bias"
        ),
        _required_field(
            "weight", DoubleType(), "Added to the logit if the text contains the term"
        ),
    ]
)

NEURAL_MODEL = StructType(
    [
        _required_field(
            "model_id", LongType(), "Key of the model; the greatest is the newest"
        ),
        _required_field("tokenizer", StringType(), "Content of a tokenizer.json file"),
        _required_field("network", BinaryType(), "Content of an ONNX file"),
    ]
)

TICKET_RATINGS = StructType(
    [
        _required_field("rating_id", LongType(), "Key of the rating"),
        *_texts("ticket_id"),
        _required_field("rated_at", TimestampType(), "When staff rated the ticket"),
        StructField("urgency", IntegerType()),
    ]
)

VOCABULARY = StructType(
    [
        _required_field("category", StringType(), "Name of the category"),
        _required_field(
            "category_idx", IntegerType(), "Its place in code point order, from 0"
        ),
    ]
)


def with_submission_id(schema: StructType) -> StructType:
    """``schema`` led by the id of the form post that a row stems from."""
    return StructType([SUBMISSIONS["submission_id"], *schema])
