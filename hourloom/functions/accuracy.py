"""Accuracy cells as ratios in [0, 1].

The two reports read accuracy differently, and both readings are kept:

* merged mode reads the raw cell: strip white space; blank, 'nan' and
  'none' are 0; drop every '%' and ','; a plain number or an (optionally
  signed) 'inf'/'infinity' is the value, anything else 0;
* project mode first reads the cell as a lenient number (so '95%' is 0),
  letting 'inf' through, and then applies the same scaling.

Scaling: a value above 1 is taken as a percentage and divided by 100, the
result is clamped to [0, 1] and rounded half up to four decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.functions.numbers import NUMBER_PATTERN, number_text
from hourloom.functions.text import _col, key_text, strip_ascii, strip_unicode

INFINITY_PATTERN = r"(?i)^[+-]?inf(inity)?\z"

# Wide exact type for the scaling step; larger magnitudes clamp by sign.
_RATIO_INPUT = "decimal(32,12)"


def _scale(value: Column, huge_sign: Column) -> Column:
    """Scale a decimal (or a huge value of the given sign) into [0, 1]."""
    scaled = F.when(value > 1, value * F.lit(0.01).cast("decimal(3,2)")).otherwise(value)
    clamped = F.greatest(F.least(scaled, F.lit(1).cast(_RATIO_INPUT)), F.lit(0).cast(_RATIO_INPUT))
    exact = F.round(clamped, 4).cast("double")
    from_huge = F.when(huge_sign < 0, F.lit(0.0)).otherwise(F.lit(1.0))
    return F.when(value.isNotNull(), exact).when(huge_sign.isNotNull(), from_huge).otherwise(F.lit(0.0))


def _sign(text: Column) -> Column:
    return F.when(F.substring(text, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))


def with_accuracy_ratios(df, cell: Column | str, merged: str | None = None, project: str | None = None, exact: bool = False):
    """Add both accuracy readings of ``cell`` as columns ``merged`` and ``project``.

    Computed in successive projections so every regex runs once per row.  With
    ``exact`` the ratios are ``decimal(5,4)`` instead of doubles.
    """
    df = df.withColumns(
        {"__acc_s": strip_unicode(key_text(cell)), "__acc_pt": number_text(_col(cell))}
    )
    df = df.withColumns(
        {
            "__acc_rest": strip_ascii(F.translate(F.col("__acc_s"), "%,", "")),
            "__acc_blank": (F.col("__acc_s") == "") | F.lower(F.col("__acc_s")).isin("nan", "none"),
            "__acc_pinf": F.col("__acc_pt").rlike(INFINITY_PATTERN),
            "__acc_pnum": F.col("__acc_pt").rlike(NUMBER_PATTERN),
        }
    )
    df = df.withColumns(
        {
            "__acc_mnum": F.col("__acc_rest").rlike(NUMBER_PATTERN),
            "__acc_minf": F.col("__acc_rest").rlike(INFINITY_PATTERN),
            "__acc_msign": _sign(F.col("__acc_rest")),
            "__acc_psign": _sign(F.col("__acc_pt")),
            "__acc_pval": F.when(
                ~F.col("__acc_pinf"),
                F.coalesce(
                    F.when(F.col("__acc_pnum"), F.col("__acc_pt").try_cast("decimal(20,6)")),
                    F.lit(0).cast("decimal(20,6)"),
                ).cast(_RATIO_INPUT),
            ),
        }
    )
    df = df.withColumn("__acc_mval", F.when(F.col("__acc_mnum"), F.col("__acc_rest").try_cast(_RATIO_INPUT)))
    df = df.withColumns(
        {
            "__acc_mhuge": F.when(
                (F.col("__acc_mnum") & F.col("__acc_mval").isNull()) | F.col("__acc_minf"), F.col("__acc_msign")
            ),
            "__acc_phuge": F.when(F.col("__acc_pinf"), F.col("__acc_psign")),
        }
    )
    out_type = "decimal(5,4)" if exact else "double"
    outputs = {}
    if merged:
        ratio = F.when(F.col("__acc_blank"), F.lit(0.0)).otherwise(_scale(F.col("__acc_mval"), F.col("__acc_mhuge")))
        outputs[merged] = ratio.cast(out_type)
    if project:
        outputs[project] = _scale(F.col("__acc_pval"), F.col("__acc_phuge")).cast(out_type)
    df = df.withColumns(outputs)
    return df.drop(*[c for c in df.columns if c.startswith("__acc_")])
