"""Token counting for full texts using a tokenizer vocabulary file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import PurePosixPath

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, SparkSession

from peerscreen.llm.text import map_texts
from peerscreen.sources.folders import HadoopPath

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for BPE rank files. Trailing whitespace has its own branch to avoid backtracking.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)
# Matches the last whitespace character before other text, where _SPLIT_PATTERN always starts a new pre-token.
_PRETOKEN_BOUNDARY_PATTERN = re.compile(r"[^\S\x1c-\x1f][\S\x1c-\x1f]")
_CHUNK_LENGTH = 2**16

TokenCounter = Callable[[str], int]


def get_default_vocabulary_path() -> str:
    """Return the path of ``DEFAULT_VOCABULARY`` in the local directory given by ``$TOKENIZER_DIR``."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"


def token_count(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Count tokens without adding special tokens; special token strings are encoded as plain text. Null gives 0.

    The file extension selects the format: ``.tiktoken`` ranks, a ``.json`` tokenizer or a SentencePiece ``.model``.
    The file is broadcast and loaded once per task.
    """
    extension = PurePosixPath(vocabulary_path).suffix
    if extension not in _LOADERS:
        raise ValueError(
            f"A vocabulary file ends in one of {', '.join(_LOADERS)}: {vocabulary_path}"
        )
    content = spark.sparkContext.broadcast(
        HadoopPath(spark, vocabulary_path).read_bytes()
    )
    counter_cache: list[TokenCounter] = []

    def count_tokens(texts: pa.Array) -> pa.Array:
        if not counter_cache:
            counter_cache.append(_LOADERS[extension](content.value))
        return pa.array(
            [
                counter_cache[0](text.decode(errors="replace"))
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, count_tokens, "bigint")


def _load_tiktoken(content: bytes) -> TokenCounter:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(chunk)) for chunk in _iter_chunks(text)
    )


def _iter_chunks(text: str) -> Iterator[str]:
    """Split long text at pre-token boundaries, so that a long whitespace run falls at the end of its chunk."""
    start = 0
    while boundary := _PRETOKEN_BOUNDARY_PATTERN.search(text, start + _CHUNK_LENGTH):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _load_tokenizer(content: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizer,
    ".model": _load_sentencepiece,
}
