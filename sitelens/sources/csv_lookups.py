"""Loading lookups that arrive as CSV files.

``load_csv`` turns a CSV file, or a folder of them, into a typed table in the
shared checkpoint folder and returns that table.  Every cell of every row is
read once, while it is written, so a load either holds the whole file or stops
with an error, whichever columns are used later.

The format: a header row; quotes around a cell that holds commas, quotes or line
breaks; a quote inside a quoted cell is doubled; backslashes are ordinary
characters.  A cell without any character is NULL and a quoted empty cell is an
empty string.  A blank line is no row.  Where rows end in CR LF, a CR LF inside
a cell is read as LF.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.session import materialize

NO_CELL = "￿"  # stands for a missing cell while parsing; Unicode reserves it for such internal use
WHOLE = r"^[+-]?\d+$"
NUMBER = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)$"
PATTERNS = {T.ByteType: WHOLE, T.ShortType: WHOLE, T.IntegerType: WHOLE, T.LongType: WHOLE, T.FloatType: NUMBER,
            T.DoubleType: NUMBER, T.DecimalType: NUMBER, T.BooleanType: "^(?i)(true|false)$"}
#: What errors about the content of a file have in their texts, as opposed to lost files or machines.
SIGNS = ("MALFORMED_CSV_RECORD", "CSV header does not conform", "Number of column in CSV header", "TextParsingException",
         "CSV cell of")


class MalformedCsv(ValueError):
    """A header, row or cell that doesn't fit the declared columns."""


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The typed table of the CSV at ``path``; raises ``MalformedCsv`` for a header with other names, a row with
    too few or too many cells, a cell that doesn't read as its declared type, or text behind a closing quote.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    options = {
        "header": True, "enforceSchema": False, "columnPruning": False, "mode": "FAILFAST", "multiLine": True,
        "quote": '"', "escape": '"', "nullValue": NO_CELL, "unescapedQuoteHandling": "RAISE_ERROR",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1,
    }
    cells = spark.read.schema(text).options(**options).csv(path)
    try:
        return materialize(cells.select(*(typed_cell(f).alias(f.name) for f in schema)), "csv-lookup")
    except (PySparkException, Py4JJavaError) as error:
        if not any(sign in str(error) for sign in SIGNS):
            raise
        raise MalformedCsv(f"{path}: {error}") from error


def typed_cell(field: T.StructField) -> Column:
    """A text cell as the type of ``field``; a cell that isn't one stops the job."""
    cell = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return cell
    pattern = PATTERNS.get(type(field.dataType), r"^\S(.*\S)?$")
    value = F.when(cell.rlike(pattern), cell.try_cast(field.dataType))
    wrong = F.raise_error(F.concat(F.lit(f"CSV cell of {field.name} is no {field.dataType.simpleString()}: "), cell))
    return F.when(cell.isNotNull(), F.coalesce(value, wrong.cast(field.dataType)))
