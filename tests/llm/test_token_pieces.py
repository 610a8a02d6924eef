"""Ids put together from pieces against those of whole texts."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tessera.llm.token_pieces import PieceEncoder, piece_encoder


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_random_texts_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(2)  # made-up texts with letters that change when lower-cased, marks and odd blanks
    parts = ["SAHİBİ", "ev", "İ", ",", ".", " ", "  ", "\n", "ß", "ǅ", "é", "Σ", "ẞ", "'s", " ", "12", "漢", "ﬁ", "KK", "a"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(6000)]
    tokenizer = Tokenizer.from_file(path)
    for _ in range(2):  # the second time all pieces are known
        ids, lengths = zip(*piece_encoder(path).encode(pa.array(texts), end_id=2))
        got = iter([int(i) for part in ids for i in part])
        for text, n in zip(texts, [int(n) for part in lengths for n in part], strict=True):
            assert [next(got) for _ in range(n)] == tokenizer.encode(text, add_special_tokens=False).ids + [2], repr(text)


def test_tokenizers_that_join_words_are_refused(tmp_path):
    letters = sorted(set("One, two."))
    whole = Tokenizer(models.BPE({c: i for i, c in enumerate([*letters, ", "])}, [(",", " ")]))
    whole.pre_tokenizer = pre_tokenizers.Split("|", "isolated")
    whole.save(str(tmp_path / "spans.json"))
    with pytest.raises(ValueError, match="span words"):
        PieceEncoder(str(tmp_path / "spans.json"))
