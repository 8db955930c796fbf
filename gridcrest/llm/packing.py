"""Pack examples into training sequences with the dot-product heuristic for vector bin packing (Panigrahy et al., 2011).

Each sequence has limits on tokens, segments and loss tokens (tokens that contribute to the loss). Of the pending pieces
that fit, the packer picks the one whose demand has the largest dot product with the remaining capacity, both normalized
by the limits. Each task packs its own partition from a bounded pool, so token ids are never shuffled.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gridcrest.frames import first_per_key
from gridcrest.llm.arrays import Batches, map_batches, slice_batches
from gridcrest.llm.tokens import CachingEncoder

PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, ids binary"""


@dataclass(frozen=True)
class Limits:
    """Per-sequence capacity limits and packing options.

    By default, an example is split only if it exceeds a limit on its own. If ``top_up`` is set, a piece is also split
    to fill a gap of at least that many tokens when no whole piece fits. ``pool`` is the number of pieces packed at a
    time.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    top_up: int | None = None
    pool: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens, self.pool) < 1:
            raise ValueError(f"Limits must be positive: {self}")


class Piece(NamedTuple):
    """A contiguous slice of one example's token ids. The first ``prompt`` tokens are masked from the loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    prompt: int
    ids: np.ndarray

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) - self.prompt

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix that satisfies both limits and the remainder."""
        size = min(max_tokens, self.prompt + max_loss_tokens)
        head = self._replace(prompt=min(self.prompt, size), ids=self.ids[:size])
        return head, self._replace(
            start=self.start + size,
            prompt=self.prompt - head.prompt,
            ids=self.ids[size:],
        )


def _tokenize_to_pieces(
    batches: Batches, encoder: CachingEncoder, limits: Limits, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], "<u4")
    for batch in slice_batches(batches, "text", 4 << 20):
        prompts = encoder.encode(batch["prompt"])
        texts = encoder.encode(batch["text"])
        for doc_id, prompt, text in zip(batch["doc_id"].to_pylist(), prompts, texts):
            ids = np.concatenate([prompt, text, end_token])
            remainder = Piece(doc_id, len(ids), 0, len(prompt), ids)
            while len(remainder.ids):
                head, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
                yield head


def pack_pieces(pieces: Iterable[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Pack one pool of pieces, each of which must fit in an empty sequence. Ties go to the earliest piece."""
    pending = list(pieces)
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = (
        np.array([piece.demand for piece in pending], float).reshape(-1, 3).T.copy()
    )
    while demands[1].any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1]:
            dot_products = (remaining / capacity**2) @ demands
            scores = dot_products * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if scores[best := scores.argmax()]:
                sequence.append(pending[best])
                demands[:, best] = 0
            elif (
                limits.top_up
                and min(remaining[0], remaining[2]) >= limits.top_up
                and dot_products[best := dot_products.argmax()]
            ):
                head, pending[best] = pending[best].cut(
                    int(remaining[0]), int(remaining[2])
                )
                sequence.append(head)
                demands[:, best] = pending[best].demand
            else:
                break
            remaining -= sequence[-1].demand
        yield sequence


def _get_cached_encoder(tokenizer: Broadcast) -> CachingEncoder:
    """Cache the encoder in the broadcast value, which workers keep between tasks, so its word cache is reused."""
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = CachingEncoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


def _pack_partition(
    batches: Batches, tokenizer: Broadcast, limits: Limits, end_id: int
) -> Iterator[dict]:
    column_names = [field.split()[0] for field in PIECE_SCHEMA.split(",")]
    sequence_id = TaskContext.get().partitionId() << 32
    for pool in batched(
        _tokenize_to_pieces(batches, _get_cached_encoder(tokenizer), limits, end_id),
        limits.pool,
    ):
        rows = []
        for sequence in pack_pieces(pool, limits):
            offset = 0
            for doc_id, doc_tokens, start, prompt_len, ids in sequence:
                length = len(ids)
                rows.append(
                    (
                        doc_id,
                        start,
                        length,
                        length - prompt_len,
                        doc_tokens,
                        sequence_id,
                        offset,
                        ids.tobytes(),
                    )
                )
                offset += length
            sequence_id += 1
        yield dict(zip(column_names, zip(*rows)))


def get_default_tokenizer_path() -> Path:
    """Return the path of the byte-level BPE vocabulary under the ``TOKENIZER_DIR`` environment variable's directory."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    limits: Limits = Limits(),
    prompt: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize every row and pack all its tokens into sequences, returning one ``PIECE_SCHEMA`` row per piece.

    An example consists of the column named by ``prompt`` (masked from the loss), then ``text``, then ``end_id``.
    ``ids`` holds the piece's token ids as little-endian 32-bit integers, of which the last ``loss_tokens`` contribute
    to the loss. ``start`` is the piece's position in the example and ``offset`` is its position in the sequence.
    Sequence ids are unique but not consecutive.

    Null texts and prompts are treated as empty, and long ones are split into as many pieces as needed. Duplicate rows
    and null ids are packed like any other row, and other columns are ignored. Each partition is sorted first, so
    packing is deterministic across task retries. Empty input returns no rows.
    """
    examples = docs.select(
        col("doc_id").cast("bigint"),
        (col(prompt) if prompt else lit(None)).cast("string").alias("prompt"),
        col("text").cast("string"),
    ).sortWithinPartitions("doc_id", "prompt", "text")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    return map_batches(
        examples, _pack_partition, PIECE_SCHEMA, tokenizer, limits, end_id
    )


def extract_exchanges(turns: DataFrame) -> DataFrame:
    """Build examples from conversations, with each assistant turn as ``text`` and the preceding turn as ``prompt``.

    ``doc_id`` is a hash of ``conv_id`` and ``turn``. Rows are deduplicated on those two columns, keeping the first by
    role and text. The prompt is null if the turn number is null or there is no preceding turn. Other columns are
    ignored.
    """
    key_cols = ["conv_id", "turn"]
    deduplicated = first_per_key(
        turns.select(*key_cols, "role", "text"),
        key_cols,
        "role NULLS LAST, text NULLS LAST",
    )
    prompts = deduplicated.selectExpr(
        "conv_id", "bigint(turn) + 1 AS turn", "text AS prompt"
    )
    responses = deduplicated.filter("role = 'assistant'").join(
        prompts.hint("merge"), key_cols, "left"
    )
    return responses.selectExpr(
        "xxhash64(conv_id, turn) AS doc_id", *key_cols, "prompt", "text"
    )
