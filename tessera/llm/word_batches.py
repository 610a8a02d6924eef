"""Words of a batch of texts as a vocabulary and integer codes, so that Python looks at each distinct
word once and numpy does the rest."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


TEXTS_AT_ONCE = 4000


def slices(*columns: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """Equal columns a few thousand rows at a time, which bounds the memory of a task."""
    for start in range(0, len(columns[0]), TEXTS_AT_ONCE):
        yield tuple(c.slice(start, TEXTS_AT_ONCE) for c in columns)


@dataclass
class WordBatch:
    """``codes[starts[i]:starts[i + 1]]`` are the words of text i, as places in ``vocabulary``.

    Every text has at least one word; that of an empty or blank text is the empty string.
    """

    vocabulary: list[str]
    codes: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per word over the words of each text."""
        return np.add.reduceat(values, self.starts[:-1]) if len(self) else np.zeros(0)


def split_words(texts: pa.Array, split: Callable[[pa.Array], pa.Array] = pc.utf8_split_whitespace) -> WordBatch:
    """Split texts (null: empty) into words and number the distinct ones."""
    words = split(pc.fill_null(texts, ""))
    numbered = words.flatten().dictionary_encode()
    offsets = words.offsets.to_numpy()
    return WordBatch(numbered.dictionary.to_pylist(), numbered.indices.to_numpy(), (offsets - offsets[:1]).astype(np.int64))
