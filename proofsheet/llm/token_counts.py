"""Count SentencePiece BPE tokens using vectorised merges over whole batches.

Texts are split into pre-tokens at boundaries that no piece can span. A batch's pre-tokens are deduplicated and
concatenated into one array. Each step merges the lowest-ranked pair of every pre-token at once. A pre-token with no
mergeable pair left is removed from the array, and its remaining symbols determine its token count.
"""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from proofsheet.llm.blocks import (
    Columns,
    to_binary_array,
    from_binary_array,
    map_texts,
    sizes_to_offsets,
)
from proofsheet.llm.corpus import document_id, document_text
from proofsheet.shipping import broadcast_by_value, register_module_by_value

register_module_by_value(__name__)

# Exclusive upper bounds of the code points that take one, two, three and four bytes in UTF-8.
_UTF8_BOUNDS = (0x80, 0x800, 0x10000, 0x110000)
_NO_PAIR = (1 << 31) - 1
# A pre-token needs one vectorised step per merge, so those longer than this are merged with a heap instead.
_MAX_ARRAY_SYMBOLS = 512
_BLOCK_BYTES = 2 << 20


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, the UTF-8 size ``n_bytes`` and the SentencePiece count ``n_tokens`` for each row of ``docs``.

    No BOS or EOS token is added, and strings such as ``<s>`` are treated as plain text. Null and empty texts have zero
    tokens. Equally ranked pairs are merged leftmost first. The model file is only needed on the driver.
    """
    counter = broadcast_by_value(docs.sparkSession, TokenCounter(model_path))

    def count_bytes_and_tokens(texts: pa.Array) -> Columns:
        return pc.binary_length(texts), counter.value.count(texts.to_pylist())

    texts_df = docs.select(document_id(), document_text())
    return map_texts(
        texts_df,
        count_bytes_and_tokens,
        "n_bytes bigint, n_tokens bigint",
        _BLOCK_BYTES,
    )


class TokenCounter:
    """Count tokens using the merge tables of a SentencePiece BPE model with byte fallback.

    Symbol ids 0 to 3 represent characters that never merge and cost 1 to 4 tokens. Ids for mergeable characters come
    next, followed by multi-character pieces.
    """

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(model_file=model_path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            id_
            for id_ in range(model.vocab_size())
            if not any(check(id_) for check in reserved_checks)
        )
        scores = {model.id_to_piece(id_): model.get_score(id_) for id_ in normal_ids}
        merged_pieces = [piece for piece in scores if len(piece) > 1]
        alphabet = sorted(set("".join(merged_pieces)))
        symbol_ids = {
            piece: symbol
            for symbol, piece in enumerate(alphabet + merged_pieces, len(_UTF8_BOUNDS))
        }

        self._costs = np.array(
            [
                1,
                2,
                3,
                4,
                *(
                    1 if piece in scores else len(piece.encode())
                    for piece in symbol_ids
                ),
            ]
        )
        self._symbols = np.searchsorted(
            _UTF8_BOUNDS, np.arange(_UTF8_BOUNDS[-1]), "right"
        ).astype(np.uint16)
        self._symbols[[ord(piece) for piece in scores if len(piece) == 1]] = 0
        self._symbols[[ord(char) for char in alphabet]] = [
            symbol_ids[char] for char in alphabet
        ]
        self._can_touch = np.zeros((len(_UTF8_BOUNDS) + len(alphabet),) * 2, bool)
        for left, right in {
            pair for piece in merged_pieces for pair in pairwise(piece)
        }:
            self._can_touch[symbol_ids[left], symbol_ids[right]] = True

        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self._merges = {
            symbol_ids[piece[:split]] << 32
            | symbol_ids[piece[split:]]: (
                rank_by_score[scores[piece]],
                symbol_ids[piece],
            )
            for piece in merged_pieces
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        self._pairs = pd.Index(list(self._merges))
        # Unknown pairs get index -1, which selects the trailing sentinel.
        self._ranks, self._results = np.array(
            [*self._merges.values(), (_NO_PAIR, 0)]
        ).T.copy()

        probe = "".join(merged_pieces[::16]) + chr(_UTF8_BOUNDS[-1] - 3)
        if self.count([probe])[0] != len(model.encode(probe)):
            raise ValueError(
                f"{model_path} is not a plain BPE model with byte fallback."
            )

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text."""
        normalised = [self._model.normalize(text) for text in texts]
        text_offsets = sizes_to_offsets([len(text) for text in normalised])
        symbols = self._symbols[
            np.frombuffer("".join(normalised).encode("utf-32-le"), np.uint32)
        ]
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._can_touch[symbols[:-1], symbols[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pre_tokens = to_binary_array(symbols, np.diff(boundaries)).dictionary_encode()
        counts = self._count_pre_tokens(*from_binary_array(pre_tokens.dictionary, "u2"))
        running_total = sizes_to_offsets(counts[pre_tokens.indices.to_numpy()])
        return np.diff(running_total[np.searchsorted(boundaries, text_offsets)])

    def _count_pre_tokens(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(sizes), np.int64)
        offsets = sizes_to_offsets(sizes)
        is_short = sizes <= _MAX_ARRAY_SYMBOLS
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, sizes)].astype(np.int64), sizes[is_short]
        )
        for index in np.flatnonzero(~is_short):
            counts[index] = self._merge_by_heap(
                symbols[offsets[index] : offsets[index + 1]].tolist()
            )
        return counts

    def _merge_in_step(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply BPE merges to all sequences of a ragged array in lockstep and return their token counts."""
        counts = np.zeros(len(sizes), np.int64)
        active = np.arange(len(sizes))
        # Terminate each sequence with an unmergeable sentinel to prevent merges across sequences.
        symbols = np.insert(symbols, np.cumsum(sizes), 0)
        sizes = sizes + 1
        pairs = self._find_pairs(symbols, np.roll(symbols, -1))
        while len(active):
            best = np.minimum.reduceat(
                self._ranks[pairs] << 32 | np.arange(len(pairs)),
                sizes_to_offsets(sizes)[:-1],
            )
            has_merge = best >> 32 != _NO_PAIR
            keep_mask = np.repeat(has_merge, sizes)
            finished_costs = sizes_to_offsets(self._costs[symbols[~keep_mask]])
            counts[active[~has_merge]] = (
                np.diff(finished_costs[sizes_to_offsets(sizes[~has_merge])]) - 1
            )

            positions = best[has_merge] & 0xFFFFFFFF
            symbols[positions] = self._results[pairs[positions]]
            pairs[positions - 1] = self._find_pairs(
                symbols[positions - 1], symbols[positions]
            )
            pairs[positions] = self._find_pairs(
                symbols[positions], symbols[positions + 2]
            )
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            pairs = pairs[keep_mask]
            sizes = sizes[has_merge] - 1
            active = active[has_merge]
        return counts

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _merge_by_heap(self, sequence: list[int]) -> int:
        """Apply BPE merges to one long sequence in O(n log n) time and return its token count."""
        symbols = dict(enumerate([0, *sequence, 0]))
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def get_merge(left: int) -> tuple[int, int] | None:
            return self._merges.get(symbols[left] << 32 | symbols[next_pos[left]])

        heap = sorted(
            (merge[0], pos, merge[1])
            for pos in range(len(sequence))
            if (merge := get_merge(pos))
        )
        while heap:
            rank, pos, result = heapq.heappop(heap)
            if pos in symbols and get_merge(pos) == (rank, result):
                del symbols[next_pos[pos]]
                symbols[pos], next_pos[pos] = result, next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left in (prev_pos[pos], pos):
                    if merge := get_merge(left):
                        heapq.heappush(heap, (merge[0], left, merge[1]))
        return self._costs[list(symbols.values())].sum() - 2
