"""Quality rules: two fixed limits, then robust multivariate outliers per language and source. All of it is SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_extract_all,
    split,
    sqrt,
    struct,
)

from ratebook.llm.corpus import WORD_PATTERN, sanitize_text
from ratebook.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from ratebook.operators.joins import Lookup
from ratebook.workspace import materialize

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]
# Each transformed statistic, with the least standard deviation granted to it. The arcsine of the root evens out
# the variance of a share. The inverse root of the length is bounded, so that no text is odd for being long.
FEATURES = {
    "1 / SQRT(n_words)": 0.02,
    "LN(word_chars / n_words)": 0.08,
    "ASIN(SQRT(n_symbols / word_chars))": 0.035,
    "ASIN(SQRT(n_capitals / word_chars))": 0.08,
    "ASIN(SQRT(n_dup_lines / n_lines))": 0.18,
    "ASIN(SQRT(n_repeat_words / n_words))": 0.2,
}

# Steps to the starts of all repeated three-word windows, by sorting within the row. The windows are first sorted
# as numbers, with a hash above the 31 bits of the start, so that only those with equal hashes are compared as text.
_REPEATED_NGRAMS_SQL = {
    "hashed": """SORT_ARRAY(TRANSFORM(SLICE(words, 1, GREATEST(SIZE(words) - 2, 0)),
        (word, i) -> SHIFTLEFT(XXHASH64(word, words[i + 1], words[i + 2]), 31) | i))""",
    "suspects": """TRANSFORM(
        FILTER(hashed, (h, i) -> 0 IN (SHIFTRIGHT(h ^ GET(hashed, i - 1), 31), SHIFTRIGHT(h ^ GET(hashed, i + 1), 31))),
        h -> INT(h & 2147483647))""",
    "windows": """SORT_ARRAY(TRANSFORM(suspects,
        i -> NAMED_STRUCT('phrase', CONCAT_WS(' ', words[i], words[i + 1], words[i + 2]), 'start', i)))""",
    "starts": """SORT_ARRAY(
        FILTER(windows, (w, i) -> w.phrase IN (GET(windows, i - 1).phrase, GET(windows, i + 1).phrase)).start)""",
}


def text_statistics(docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` and these counts over each whole ``text``, all 0 if it is null or empty.

    ``n_words`` lie between ASCII white space and have ``word_chars`` code points, of which ``n_symbols`` are one of
    ``#*$%&|<>`` and ``n_capitals`` upper case. Of the ``n_lines`` with a word, ``n_dup_lines`` equal an earlier one.
    ``n_repeat_words`` lie in a window of three words that the text has more than once.
    """
    rows = docs.select(struct(*carry).alias("carried"), sanitize_text()).withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    for name, step in _REPEATED_NGRAMS_SQL.items():
        rows = rows.withColumn(name, expr(step))
    counts = rows.selectExpr(
        "carried",
        "SIZE(words) AS n_words",
        "LENGTH(CONCAT_WS('', words)) AS word_chars",
        "REGEXP_COUNT(text, '[#*$%&|<>]') AS n_symbols",
        "SIZE(lines) - SIZE(ARRAY_DISTINCT(lines)) AS n_dup_lines",
        """AGGREGATE(TRANSFORM(starts, (start, i) -> LEAST(3, GET(starts, i + 1) - start)),
            0, (total, covered) -> total + covered) AS n_repeat_words""",
        "SIZE(lines) AS n_lines",
        r"REGEXP_COUNT(text, r'\p{Lu}') AS n_capitals",
    )
    return counts.select("carried.*", *(col(name).cast("long") for name in STATISTICS))


def evaluate_quality(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.6,
    tail: float = 1e-6,
    min_group: int = 50,
) -> DataFrame:
    """For each row: the columns ``carry``, the :func:`text_statistics`, and whether the text is ``kept``.

    A text has ``base_failed`` if it has under ``min_words`` words, or over ``max_repeat_percent`` of them repeat.
    The minimum covariance determinant of the :data:`FEATURES` of all other texts is estimated per ``lang`` and
    ``source``. A text is rejected if a normal distribution has only the share ``tail`` beyond its Mahalanobis
    ``distance``. A source with under ``min_group`` texts is judged by its language, and such a language by the
    whole corpus; ``fitted_on`` tells which.

    Null and empty texts fail the base rules, and a text that does has no distance. A null language or source is a
    group like any other. Repeated rows each count and are judged alike. An empty table gives no rows.
    """
    keyed = docs.select(
        struct(*carry).alias("carried"),
        "text",
        expr("ARRAY(STRING(lang), STRING(source)) AS peers"),
    )
    too_poor = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    measured = text_statistics(keyed, ["carried", "peers"]).withColumn(
        "base_failed", expr(too_poor)
    )
    point = expr(f"IF(base_failed, NULL, ARRAY({', '.join(FEATURES)}))")
    measured = materialize(measured.withColumn("point", point), "text-statistics")

    fits = fit_robust_covariance(
        measured.filter("NOT base_failed"), list(FEATURES.values()), support, min_group
    )
    judged = Lookup(fits, ["peers"]).join(measured, "left")
    judged = judged.withColumn(
        "distance", sqrt(squared_mahalanobis_distance(len(FEATURES)))
    )
    limit = chi_square_quantile(1 - tail, len(FEATURES)) ** 0.5
    kept = ~col("base_failed") & (col("distance") <= limit)
    return judged.select(
        "carried.*",
        *STATISTICS,
        "base_failed",
        kept.alias("kept"),
        "distance",
        "fitted_on",
    )
