"""Column-level helpers shared by the operators: type families, NaN handling, quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)
NUMERIC_TYPES = INTEGRAL_TYPES + FRACTIONAL_TYPES
TIMESTAMP_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)

# Unicode whitespace, as Python's str.strip() understands it.
UNICODE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def q(name: str) -> str:
    """Back-quote a column name for use in expressions and ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def family(dtype: T.DataType) -> str:
    """numeric, timestamp, boolean or other (strings and everything else)."""
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, TIMESTAMP_TYPES):
        return "timestamp"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.StringType):
        return "string"
    return "other"


def columns_of(df: DataFrame, *families: str, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Names of the columns whose family is one of ``families``, in schema order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if family(f.dataType) in families and f.name not in skip]


def is_integral(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, INTEGRAL_TYPES)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that every statistic treats it as missing."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def missing(c: Column, dtype: T.DataType) -> Column:
    """True when a cell is missing: NULL, or NaN for floating columns."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_numeric(df: DataFrame, name: str) -> Column:
    """A numeric column as double with NaN turned into NULL."""
    dtype = df.schema[name].dataType
    c = col(name).cast("double")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return nan_to_null(c)
    return c


def utrim(c: Column) -> Column:
    """Strip surrounding Unicode whitespace (by default Spark's trim only removes spaces)."""
    return F.btrim(c, F.lit(UNICODE_SPACE))


def as_text(c: Column, dtype: T.DataType) -> Column:
    """A value rendered as text; booleans as ``True``/``False`` like the rest of the library."""
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")


def name_parts(name: str) -> list[str]:
    """Lower-case ``_``-separated parts of a column name."""
    return [p for p in name.lower().split("_") if p]


def to_long(df: DataFrame, exprs: dict[str, Column], keep: list[str] | tuple[str, ...] = (),
            name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Unpivot ``{column_name: expression}`` into ``(keep..., column_name, value)`` rows.

    All expressions must share one type.  One narrow projection, no shuffle.
    """
    if not exprs:
        raise ValueError("to_long needs at least one column")
    pairs = F.array(*[F.struct(F.lit(n).alias(name_col), e.alias(value_col)) for n, e in exprs.items()])
    return df.select(*[col(k) for k in keep], F.inline(pairs))


def unique_names(names: list[str], taken: list[str] | tuple[str, ...] = ()) -> list[str]:
    """Make generated column names unique the way Spark compares them (ignoring case):
    a repeated name gets ``_2``, ``_3`` ... appended."""
    seen = {t.lower() for t in taken}
    out = []
    for name in names:
        candidate, n = name, 1
        while candidate.lower() in seen:
            n += 1
            candidate = f"{name}_{n}"
        seen.add(candidate.lower())
        out.append(candidate)
    return out
