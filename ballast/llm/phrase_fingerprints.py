"""Lempel-Ziv phrase fingerprints, for a similarity measure that approximates compression distance.

Each text is parsed as in LZ78: every phrase is the shortest string not yet in the dictionary. Texts
that compress well together build similar dictionaries, so the Jaccard similarity of their phrase sets
is a proxy for compressing them (Raff and Nicholas 2017). A fingerprint is a bottom-k MinHash signature
of the phrase set, which is enough to estimate that similarity. No word tokenization is needed, so
code, logs and writing systems without spaces are handled the same way as prose.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    lit,
    lower,
    lpad,
    sort_array,
    transform,
    try_divide,
    when,
)

from ballast.functions.sql_text import quoted
from ballast.llm.arrays import lengths_to_offsets, is_run_start
from ballast.llm.frames import with_computed_columns

SIGNATURE_SIZE = 128

# If the next text shares a smaller fraction as a prefix, parse it from scratch instead of rolling back the dictionary.
_MIN_SHARED_FRACTION = 0.25


def fingerprint_texts(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    *,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add fingerprint columns with the ``size`` smallest 31-bit phrase hashes of each text, in ascending order.

    ``columns`` maps each output column to its input text column, by default ``fingerprint`` to
    ``text``. No shuffle is required. Within a batch, duplicate texts in any of the columns are parsed
    only once, as is the common prefix of a text's revisions.

    Texts are never truncated, and identical texts and duplicate rows get identical fingerprints. A
    text with fewer than ``size`` phrases keeps them all; a null or empty text gets an empty fingerprint.
    Invalid UTF-8 bytes are treated as U+FFFD. Existing columns with the output names are replaced,
    other columns pass through, and empty input returns no rows.
    """
    if size < 1:
        raise ValueError("a fingerprint must hold at least one hash")
    columns = columns or {"fingerprint": "text"}

    def fingerprint_batch(*text_arrays: pa.Array) -> list[pa.Array]:
        dict_encoded = pa.concat_arrays(text_arrays).dictionary_encode()
        n_rows = len(text_arrays[0])
        distinct_texts = dict_encoded.dictionary.cast(pa.large_binary())
        signatures = compute_signatures(
            [text.as_py().decode(errors="replace") for text in distinct_texts], size
        )
        signature_array = pa.ListArray.from_arrays(
            lengths_to_offsets([len(hashes) for hashes in signatures]),
            np.concatenate(signatures),
        )
        return [
            signature_array.take(dict_encoded.indices[start : start + n_rows])
            for start in range(0, len(dict_encoded), n_rows)
        ]

    fields = ", ".join(f"{quoted(name)} ARRAY<INT>" for name in columns)
    return with_computed_columns(
        docs,
        fields,
        fingerprint_batch,
        *(coalesce(name, lit("")) for name in columns.values()),
    )


def jaccard_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from fingerprints of the given ``size``.

    The smallest hashes of the union are a uniform sample of both texts' phrases, so the estimate is
    unbiased, and exact for short texts. Two empty texts score 1.0; a null input returns null.
    Unrelated texts in the same language share their short phrases and score about 0.2.
    """
    sample = F.slice(sort_array(array_union(left, right)), 1, size)
    intersection = array_intersect(sample, array_intersect(left, right))
    both_empty = array_size(left) + array_size(right) == 0
    return coalesce(
        try_divide(array_size(intersection), array_size(sample)), when(both_empty, 1.0)
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string with eight lowercase hex digits per hash."""
    return lower(
        array_join(transform(fingerprint, lambda value: lpad(F.hex(value), 8, "0")), "")
    )


def compute_signatures(texts: Sequence[str], size: int) -> list[np.ndarray]:
    """Return each text's fingerprint. Texts are parsed in sorted order so that common prefixes are adjacent."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    signatures = [None] * len(texts)
    hashes = np.zeros(0, np.int32)
    for text_idx, (dictionary, n_reused) in zip(
        order, iter_lz78_dictionaries(map(texts.__getitem__, order))
    ):
        new_hashes = map(
            xxhash.xxh3_64_intdigest,
            map(str.encode, islice(dictionary, n_reused, None)),
        )
        hashes = np.concatenate(
            [
                hashes[:n_reused],
                (np.fromiter(new_hashes, np.uint64) >> 33).astype(np.int32),
            ]
        )
        sorted_hashes = np.sort(hashes)
        signatures[text_idx] = sorted_hashes[is_run_start(sorted_hashes)][:size].copy()
    return signatures


def iter_lz78_dictionaries(
    texts: Iterable[str],
) -> Iterator[tuple[Collection[str], int]]:
    """Yield each text's LZ78 phrases in order, along with the number reused from the previous text.

    Parsing has no lookahead, so the phrases within the prefix shared with the previous text are reused
    and only the remainder is parsed. Any leftover suffix is a phrase that is already in the dictionary.
    The yielded phrases are a live view, valid only until the iterator advances.
    """
    dictionary, parsed_prefix = {}, ""
    for text in texts:
        start = len(parsed_prefix)
        if not text.startswith(parsed_prefix[: int(_MIN_SHARED_FRACTION * start)]):
            dictionary, start = {}, 0
        common_prefix_length = bisect_left(
            range(start),
            True,
            key=lambda i: not text.startswith(parsed_prefix[: i + 1]),
        )
        while start > common_prefix_length:
            start -= len(dictionary.popitem()[0])
        n_reused, phrase = len(dictionary), ""
        for character in text[start:]:
            phrase += character
            if phrase not in dictionary:
                dictionary[phrase] = None
                phrase = ""
        parsed_prefix = text.removesuffix(phrase)
        yield dictionary.keys(), n_reused
