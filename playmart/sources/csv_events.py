"""Daily CSV exports of the log: reading, typing and writing.

CSV fields are text; '' stands for a missing value. Epoch fields may be cut
to six significant digits in exponent form ('1.70286E+12'), so they go
through a double, while whole digits stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.keys import text_to_long_via_double, text_to_number
from playmart.schemas import LOG_KEYS
from playmart.sources.files import relative_path, with_row_numbers

# Fields of a CSV export, in file order: the log keys without userAgent.
CSV_FIELDS = [k for k in LOG_KEYS if k != "userAgent"]
CSV_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True) for k in CSV_FIELDS])

# The eleven columns of the denormalised play extract, in its order.
EXTRACT_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length",
                   "level", "location", "sessionId", "song", "userId"]

_INT_FIELDS = ("itemInSession", "sessionId", "status", "userId")


def read_event_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """All daily CSV files under a folder as text rows, with their file and line number.

    ``source_file`` is the path below the folder. ``line_no`` is 2 for the first
    row after the header and one more for each further row, whatever line
    breaks its fields hold. Every field is read as text; empty fields stay ''
    (not NULL), doubled quotes are unescaped, and nothing is trimmed. A
    quoted field may hold line breaks, so a file is read by one task, row by row.
    """
    df = (spark.read
          .option("header", True).option("escape", '"').option("quote", '"')
          .option("multiLine", True).option("lineSep", "\n").option("recursiveFileLookup", True)
          .option("pathGlobFilter", "*.csv").option("emptyValue", "")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("encoding", "UTF-8").option("mode", "FAILFAST")
          .schema(CSV_SCHEMA).csv(folder))
    rows = df.select(relative_path(folder).alias("source_file"), F.col("_metadata.file_block_start").alias("block_start"), *CSV_FIELDS)
    return with_row_numbers(rows.na.fill("", CSV_FIELDS), "source_file", "line_no", first=2)


def typed_events(csv_rows: DataFrame) -> DataFrame:
    """Cast text fields on load: ints, a double length and epoch longs; '' gives NULL."""
    cols = []
    for c in csv_rows.columns:
        if c in _INT_FIELDS:
            cols.append(text_to_number(c, "int").alias(c))
        elif c == "length":
            cols.append(text_to_number(c, "double").alias(c))
        elif c in ("ts", "registration"):
            cols.append(text_to_long_via_double(c).alias(c))
        else:
            cols.append(F.col(c))
    return csv_rows.select(*cols)


def play_extract(csv_rows: DataFrame) -> DataFrame:
    """Rows with an artist, as the eleven extract columns of unchanged text."""
    return csv_rows.where(F.col("artist") != "").select(*EXTRACT_COLUMNS)


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header, every field quoted, quotes doubled, no trimming."""
    (df.write.mode("overwrite")
       .option("header", True).option("quoteAll", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("encoding", "UTF-8").option("emptyValue", "")
       .csv(path))
