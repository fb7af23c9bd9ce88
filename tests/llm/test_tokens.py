import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from chalkline.llm import tokens
from chalkline.llm.batches import slice_by_size
from chalkline.llm.tokens import with_token_counts
from tests.llm.corpus import generate_text

TEXT_FRAGMENTS = [
    "word",
    "It",
    "'s",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "é",
    "中",
    "😀",
    "12",
    "<|endoftext|>",
    "<s>",
    "́",
]


def count_with_library(path: str, texts: list[str]) -> list[int]:
    if path.endswith(".model"):
        return [*map(len, SentencePieceProcessor(model_file=path).encode(texts))]
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(documents, name):
    rng = random.Random(1)
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    fuzzed_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(300)]
    texts = [None, "", " ", "x" * 20_000, generate_text(rng, 30_000), *fuzzed_texts]
    counts_df = with_token_counts(
        documents(texts).coalesce(2), path, piece_chars=3, batch_bytes=500
    )
    actual = [row.n_tokens for row in counts_df.orderBy("doc_id").collect()]
    assert actual == count_with_library(path, [text or "" for text in texts])


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_common_tokenizers_support_chunking(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    assert tokens._supports_chunking(tokens._LOADERS[path.suffix](path.read_bytes()))


def test_skips_chunking_when_tokens_cross_word_boundaries(documents, tmp_path):
    Tokenizer(WordLevel({"?": 0}, unk_token="?")).save(path := f"{tmp_path}/whole.json")
    assert with_token_counts(documents(["a b " * 500]), path).first().n_tokens == 1


def test_rejects_unsupported_tokenizer_format(documents):
    with pytest.raises(ValueError, match="neither"):
        with_token_counts(documents([]), "ranks.txt")


def test_batches_by_byte_size_and_isolates_oversized_items():
    sizes = [4, 6, 1, 50, 0, 0, 9, 2]
    assert [sizes[batch] for batch in slice_by_size(sizes, 10)] == [
        [4, 6],
        [1],
        [50],
        [0, 0, 9],
        [2],
    ]
