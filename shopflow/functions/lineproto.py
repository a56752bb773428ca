"""Line-protocol text for points, built from JVM-side string expressions.

A line is ``measurement[,tag=value...] field=value time``. Tags appear in key
order, NULL tags are left out, and each comma, space and equals sign in the
measurement, tag keys and tag values is escaped with a backslash. Integer
fields are written as ``<n>i``. Float fields use the shortest digits that read
back as the same double, in the familiar layout of ``repr``: plain notation
for decimal exponents -4..15 (``100.0``, ``0.001``), scientific otherwise
(``1e+16``, ``1.5e-05``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.schema import TAGS


def escape(c: Column) -> Column:
    """Backslash before each comma, space and equals sign."""
    return F.regexp_replace(c, r"([, =])", r"\\$1")


# Scientific text of |v| with the fewest significant digits (15, 16 or 17) that
# read back as v. For a normal double at most one 15-digit decimal lies within
# half an ulp of it, so when 15 digits read back, the digits with trailing zeros
# stripped are the shortest round-trip digits; otherwise the nearest 16- or
# 17-digit decimal is. (For subnormal values this may keep a few extra digits.)
_SCI = """
CASE WHEN CAST(format_string('%.14e', abs(_v)) AS DOUBLE) = abs(_v) THEN format_string('%.14e', abs(_v))
     WHEN CAST(format_string('%.15e', abs(_v)) AS DOUBLE) = abs(_v) THEN format_string('%.15e', abs(_v))
     ELSE format_string('%.16e', abs(_v)) END
"""
_DIGITS = "regexp_replace(replace(substring_index(_s, 'e', 1), '.', ''), '0+$', '')"
_EXP = "CAST(substring_index(_s, 'e', -1) AS INT)"
_LAYOUT = """
CASE WHEN _e >= 0 AND _e < 16 THEN
       CASE WHEN length(_d) <= _e + 1 THEN _d || repeat('0', _e + 1 - length(_d)) || '.0'
            ELSE substring(_d, 1, _e + 1) || '.' || substring(_d, _e + 2) END
     WHEN _e < 0 AND _e >= -4 THEN '0.' || repeat('0', -_e - 1) || _d
     ELSE CASE WHEN length(_d) = 1 THEN _d ELSE substring(_d, 1, 1) || '.' || substring(_d, 2) END
          || 'e' || CASE WHEN _e < 0 THEN '-' ELSE '+' END
          || CASE WHEN abs(_e) < 10 THEN '0' ELSE '' END || CAST(abs(_e) AS STRING) END
"""
_FLOAT = """
CASE WHEN isnan(_v) THEN 'nan'
     WHEN _v = double('inf') THEN 'inf'
     WHEN _v = double('-inf') THEN '-inf'
     WHEN _v = 0 THEN CASE WHEN CAST(_v AS STRING) = '-0.0' THEN '-0.0' ELSE '0.0' END
     ELSE CASE WHEN _v < 0 THEN '-' ELSE '' END || _t END
"""


def with_value_text(points: DataFrame, out: str = "value_text") -> DataFrame:
    """Add the field value as line-protocol text: ``<n>i`` for integer fields."""
    return (
        points.withColumn("_v", F.col("value"))
        .withColumn("_s", F.when(~F.isnan("_v") & (F.abs("_v") < float("inf")) & (F.col("_v") != 0),
                                 F.expr(_SCI)))
        .withColumn("_d", F.expr(_DIGITS))
        .withColumn("_e", F.expr(_EXP))
        .withColumn("_t", F.expr(_LAYOUT))
        .withColumn(
            out,
            F.when(F.col("is_int"), F.concat(F.col("_v").cast("bigint").cast("string"), F.lit("i")))
            .otherwise(F.expr(_FLOAT)),
        )
        .drop("_v", "_s", "_d", "_e", "_t")
    )


def line_text(precision: str = "ns") -> Column:
    """The whole line; needs ``value_text`` from :func:`with_value_text`."""
    if precision == "s":
        ts = F.unix_seconds("time").cast("string")
    elif precision == "ns":
        ts = (F.unix_micros("time").cast("decimal(20,0)") * 1000).cast("string")  # a long ends in 2262
    else:
        raise ValueError("precision must be 's' or 'ns'")
    tags = F.concat_ws(
        "",
        *[
            F.when(F.col(t).isNotNull(), F.concat(F.lit(","), escape(F.lit(t)), F.lit("="), escape(F.col(t))))
            for t in TAGS
        ],
    )
    return F.concat(
        escape(F.col("measurement")), tags, F.lit(" "), F.col("field"), F.lit("="),
        F.col("value_text"), F.lit(" "), ts,
    )
