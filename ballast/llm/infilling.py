"""The fill-in-the-middle (FIM) transformation, used to train left-to-right models on infilling.

Each text is split into prefix, middle and suffix, and the middle is moved to the end (Bavarian et al.
2022). Splits fall on unit boundaries. The units are never materialized: their end positions go into a
:class:`BoundarySet`, and two select queries give the split offsets. Python only computes the offsets;
random number generation, slicing and concatenation run in Spark.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import pairwise, permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from ballast.llm.arrays import flatten_bytes, lengths_to_offsets
from ballast.llm.boundary_set import BoundarySet
from ballast.llm.frames import with_computed_columns

PLAIN, PSM, SPM = "plain", "psm", "spm"
UNITS = ("word", "line", "character")


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the three segments. They must not overlap, or the output would be ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_substring = any(a in b for a, b in permutations(tokens, 2))
        has_partial_overlap = any(
            a.endswith(b[:n])
            for a, b in product(tokens, tokens)
            for n in range(1, len(b))
        )
        if has_substring or has_partial_overlap:
            raise ValueError(f"the sentinels {tokens} can overlap")


def fill_in_middle(
    docs: DataFrame,
    *,
    percent: int = 50,
    spm_percent: int = 50,
    unit: str = "word",
    sentinels: Sentinels = Sentinels(),
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply FIM to ``percent`` of the texts, using suffix-prefix-middle order for ``spm_percent`` of those.

    Adds ``n`` (the number of units), ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and
    ``middle_chars`` (lengths in code points; null if plain) and ``output``. A unit is a ``word`` with
    its leading whitespace, a ``line`` with its newline, or a ``character``; any trailing remainder
    counts as one more unit. Both split points are sampled uniformly from the n + 1 boundaries of the
    full text, and the middle is empty if they coincide. All random values derive from the SHA-256 of
    the seed and the id, so reruns and duplicate rows give the same result. If the id is null, the text
    is hashed instead.

    Null text is treated as empty. Empty texts and texts containing a sentinel stay plain. Existing
    columns with the five output names are overwritten, other columns pass through, and empty input
    returns no rows.
    """
    if unit not in UNITS:
        raise ValueError(f"the unit must be one of {UNITS}, not {unit!r}")
    text = coalesce(text_col, lit(""))
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(col(id_col).cast("string"), text)), 256
    )
    rand_ints = [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    split_df = with_computed_columns(
        docs,
        "n LONG, prefix_chars LONG, middle_chars LONG",
        lambda *inputs: _compute_split_points(unit, *inputs),
        text,
        *rand_ints[:2],
    )

    is_plain = (text == "") | (rand_ints[2] % 100 >= percent)
    for token in astuple(sentinels):
        is_plain |= text.contains(token)
    with_form_df = split_df.withColumn(
        "form",
        when(is_plain, PLAIN)
        .when(rand_ints[3] % 100 < spm_percent, SPM)
        .otherwise(PSM),
    )

    form = col("form")
    prefix_len = col("prefix_chars")
    middle_len = col("middle_chars")
    prefix = lit(sentinels.prefix), substr(text, lit(1), prefix_len)
    suffix = lit(sentinels.suffix), substr(text, prefix_len + middle_len + 1)
    middle = lit(sentinels.middle), substr(text, prefix_len + 1, middle_len)
    output = when(form == PSM, concat(*prefix, *suffix, *middle))
    output = output.when(form == SPM, concat(*suffix, *prefix, *middle)).otherwise(text)
    length_cols = {
        name: when(form != PLAIN, col(name))
        for name in ("prefix_chars", "middle_chars")
    }
    return with_form_df.withColumns(length_cols | {"output": output})


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Invert :func:`fill_in_middle`, recovering the exact original text from ``output`` and ``form``."""
    context = substring_index(output, sentinels.middle, 1)
    prefix = substring_index(
        substring_index(context, sentinels.prefix, -1), sentinels.suffix, 1
    )
    suffix = substring_index(
        substring_index(context, sentinels.suffix, -1), sentinels.prefix, 1
    )
    middle = substring_index(output, sentinels.middle, -1)
    return when(form == PLAIN, output).otherwise(concat(prefix, middle, suffix))


def _compute_split_points(
    unit: str, texts: pa.Array, *rand_ints: pa.Array
) -> np.ndarray:
    """Return a (3, n_texts) array of unit counts, prefix lengths and middle lengths, with lengths in code points."""
    data = flatten_bytes(texts)[0]
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    # Drop UTF-8 continuation bytes: the leading byte is enough to detect ASCII whitespace.
    is_boundary = _find_unit_boundaries(data[data & 0xC0 != 0x80], unit)
    is_boundary[offsets] = True
    splits = np.empty((3, len(texts)), np.int64)
    for i, ((start, stop), *row_rands) in enumerate(
        zip(pairwise(offsets), *(column.to_pylist() for column in rand_ints))
    ):
        boundaries = BoundarySet(is_boundary[start : stop + 1])
        middle_start, middle_end = sorted(
            boundaries.select(rand % len(boundaries)) for rand in row_rands
        )
        splits[:, i] = len(boundaries) - 1, middle_start, middle_end - middle_start
    return splits


def _find_unit_boundaries(characters: np.ndarray, unit: str) -> np.ndarray:
    """Return a mask of unit boundaries, with one entry before each character and one after the last."""
    is_boundary = np.ones(len(characters) + 1, bool)
    if unit == "line":
        is_boundary[1:] = characters == 0x0A
    elif unit == "word":
        is_space = (characters == 0x20) | ((characters >= 0x09) & (characters <= 0x0D))
        is_boundary[1:-1] = ~is_space[:-1] & is_space[1:]
    return is_boundary
