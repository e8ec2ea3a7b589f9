"""Reader for pages saved as HTML files, for crawlers that do not keep a fetch log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    timestamp_add,
    unix_micros,
    url_decode,
    xxhash64,
)

from cohortlens.settings import HTTP_OK


def read_page_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the UTF-8 ``<percent-encoded url>.html`` files under ``input_dir`` as a stored pages table.

    Each file is treated as a successful fetch, with its UTC modification time as ``fetched_at``.
    """
    files_df = spark.read.load(
        input_dir,
        format="binaryFile",
        pathGlobFilter="*.html",
        recursiveFileLookup=True,
    )
    encoded_url = regexp_extract("path", r"([^/]+)\.html\z", 1)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    fetched_at = timestamp_add("MICROSECOND", unix_micros("modificationTime"), epoch)
    return files_df.select(
        xxhash64("path").alias("fetch_id"),
        url_decode(encoded_url).alias("url"),
        fetched_at.alias("fetched_at"),
        lit(HTTP_OK).alias("status"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
    )
