"""Text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from citydesk.llm import arrays

REPEAT_WINDOW = 8

# Maps each statistic name to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": b"!\"'(),-./:;?",
    "n_digits": b"0123456789",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_short_words",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def rule_statistics(text: Column) -> Column:
    """Return a struct of :data:`STATISTICS` for the full text; all are 0 if it is null or empty.

    - word_chars: code points in words.
    - n_short_words: words of at most three code points, a proxy for function words in prose.
    - n_echo_words: words identical to the preceding word.
    - n_repeat_words: words in an eight-word window that occurs more than once in the text.
    - n_lines: non-blank lines. n_dup_lines: those that duplicate an earlier line.
    """
    return arrays.text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = arrays.split_words(texts)

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(words.rows, weights, len(texts)).astype(np.int64)

    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    counts = {
        "n_words": sum_per_text(None),
        "word_chars": sum_per_text(lengths),
        "n_short_words": sum_per_text(lengths <= 3),
        "n_echo_words": sum_per_text(repeats_previous),
        "n_repeat_words": sum_per_text(_in_repeated_window(words)),
        **_line_counts(texts),
    }
    encoded = texts.cast(pa.binary()).to_pylist()
    for name, characters in _CHARACTER_CLASSES.items():
        counts[name] = [
            len(text) - len(text.translate(None, characters)) for text in encoded
        ]
    return arrays.to_struct_array(
        **{name: pa.array(counts[name], pa.int64()) for name in STATISTICS}
    )


def _in_repeated_window(words: arrays.Words) -> np.ndarray:
    row_word_keys = (
        words.rows.astype(np.uint64) << np.uint64(32)
    ) | words.codes.astype(np.uint64)
    hashes = arrays.window_hashes(
        arrays.combine_hashes(np.uint64(0), row_word_keys), REPEAT_WINDOW
    )
    # A window that crosses a text boundary includes keys from both rows, so it has no duplicate.
    starts = np.flatnonzero(arrays.duplicate_mask(hashes))
    covered = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WINDOW):
        covered[starts + shift] = True
    return covered


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())), 0
    )
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(rows, minlength=len(texts))
    n_distinct = np.bincount(np.unique(rows << 32 | codes) >> 32, minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
