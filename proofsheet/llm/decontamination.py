"""Benchmark decontamination: find exact and approximate matches of test items in a corpus.

An item that allows k edits is split into k + 1 pieces, so by the pigeonhole principle at least one stays intact. Exact
piece hits therefore cover every match, and Myers' edit distance verifies the candidates. Likewise, some run of j
adjacent pieces, called a *section* here, has fewer than j errors (Navarro and Baeza-Yates, "Very Fast and Simple
Approximate String Matching", 1999). A section fits in one machine word, so false positives are filtered out in bulk
before any full item is compared.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, chain
from math import ceil
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    isnotnull,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
)

from proofsheet.llm.blocks import (
    Columns,
    flat_map_texts,
    sizes_to_offsets,
    ragged_positions,
)
from proofsheet.llm.corpus import KEY_BYTES, document_key, document_text, row_struct
from proofsheet.llm.edit_distance import (
    build_character_masks,
    substring_distance,
    substring_distances,
)
from proofsheet.llm.lines import non_blank_lines
from proofsheet.operators.joins import broadcast_if_small
from proofsheet.shipping import broadcast_by_value, register_module_by_value

register_module_by_value(__name__)

# Indexing this many characters of test items takes about 100 MB.
INDEX_CHARS = 1_000_000
_SECTION_CHARS = 48
# Section matching compares code points modulo this number. Collisions can only lower a distance.
_CHARACTER_CLASSES = 128
_HITS_PER_STEP = 8192


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 10,
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """Return one row per document (``doc``) and matching test item (``item_id``), with the minimum edit ``distance``.

    ``items`` has an integer ``item_id`` and a ``text``. Both sides are lowercased, and each run of non-alphanumeric
    characters is collapsed to one space. A document matches an item if the edit distance to one of its substrings is
    at most ``error_percent`` of the item's length, rounded down. Items that are null or have no alphanumeric
    characters never match; duplicate items are reported separately. The corpus is scanned once per ``index_chars``
    characters of items, which bounds the broadcast size.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and below 100.")
    texts = docs.select(document_key(), document_text())
    blocks = _iter_item_blocks(items, index_chars)
    indexes = (
        broadcast_by_value(docs.sparkSession, PieceIndex(block, error_percent))
        for block in blocks
    )
    schema = "item_id bigint, distance bigint"
    return reduce(
        DataFrame.union,
        (
            flat_map_texts(texts, ["doc"], partial(_scan, index), schema)
            for index in indexes
        ),
    )


def build_contamination_report(
    docs: DataFrame, items: DataFrame, error_percent: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the distinct matching ``item_ids`` for each row of ``docs``.

    ``min_distance`` is the edit distance of the closest item, or null for a clean document. See ``find_contamination``.
    """
    # Wrap the id in a struct so that collect_set does not drop nulls.
    item_ids = sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids")
    matches = (
        find_contamination(docs, items, error_percent)
        .groupBy("doc")
        .agg(item_ids, F.min("distance").alias("min_distance"))
    )
    lookup = broadcast_if_small(matches, KEY_BYTES + 8 * size("item_ids"))
    matched_ids = coalesce("item_ids", array())
    return (
        docs.select(document_key())
        .join(lookup, "doc", "left")
        .select(
            "doc.doc_id",
            isnotnull("min_distance").alias("contaminated"),
            size(matched_ids).cast("bigint").alias("n_items"),
            matched_ids.alias("item_ids"),
            "min_distance",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_percent: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_contamination`` finds a test item."""
    doc_keys = broadcast_if_small(
        find_contamination(docs, items, error_percent).select("doc").distinct(),
        KEY_BYTES,
    )
    return (
        docs.select(document_key(), row_struct())
        .join(doc_keys, "doc", "left_anti")
        .select("row.*")
    )


def add_long_lines_as_items(
    items: DataFrame, min_letters: int = 60, min_joined_letters: int = 30
) -> DataFrame:
    """Add lines that are too long to match by chance as extra test items, under the original item's id.

    Line filters remove the inner lines of a frequently quoted item as boilerplate; this lets the remaining lines still
    match. The removal also leaves the first and last lines adjacent, so their concatenation is added too. It is not a
    natural phrase, so ``min_joined_letters`` is a sufficient threshold for it.
    """

    def count_alnum(text: Column) -> Column:
        return regexp_count(text, lit(r"[\p{L}\p{N}]"))

    lines = non_blank_lines(col("text"))
    ends = concat_ws("\n", get(lines, 0), get(lines, size(lines) - 1))
    long_ends = F.filter(
        array(ends),
        lambda text: (size(lines) > 2) & (count_alnum(text) >= min_joined_letters),
    )
    long_lines = F.filter(lines, lambda line: count_alnum(line) >= min_letters)
    texts = array_distinct(concat(long_lines, long_ends, array("text")))
    return items.select("item_id", explode(texts).alias("text"))


def normalise(texts: pa.Array) -> list[str]:
    """Lowercase the texts, collapse each run of non-alphanumeric characters to one space, and trim."""
    collapsed = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pN]{2,}|[^\pL\pN ]", " "
    )
    return pc.ascii_trim(collapsed, " ").to_pylist()


def _iter_item_blocks(
    items: DataFrame, index_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield at least one list of (id, text), each with at most ``index_chars`` characters or one oversized item."""
    block, n_chars = [], 0
    for item_id, text in items.select(
        col("item_id").cast("bigint"), document_text()
    ).toLocalIterator():
        if block and n_chars + len(text) > index_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text) + 1
    yield block


def _scan(index: Broadcast, block: pa.RecordBatch) -> Columns:
    matches = index.value.search(normalise(block["text"]))
    return list(zip(*matches)) or [[], [], []]


class _Item(NamedTuple):
    item_id: int | None
    text: str
    budget: int


class PieceIndex:
    """An Aho-Corasick index that maps the pieces of test items to the sections that contain them."""

    def __init__(self, items: list[tuple[int | None, str]], error_percent: int):
        texts = normalise(pa.array([text for _, text in items], pa.string()))
        self.items = [
            _Item(item_id, text, len(text) * error_percent // 100)
            for (item_id, _), text in zip(items, texts)
            if text
        ]

        sections, postings = [], {}
        for item_idx, (_, text, max_edits) in enumerate(self.items):
            n_pieces = max_edits + 1
            bounds = [len(text) * piece // n_pieces for piece in range(n_pieces + 1)]
            pieces_per_section = max(1, _SECTION_CHARS // ceil(len(text) / n_pieces))
            for pieces in np.array_split(
                range(n_pieces), ceil(n_pieces / pieces_per_section)
            ):
                start = bounds[pieces[0]]
                stop = bounds[pieces[-1] + 1]
                for piece in pieces:
                    end_offset = bounds[piece + 1] - 1 - start
                    postings.setdefault(
                        text[bounds[piece] : bounds[piece + 1]], []
                    ).append((len(sections), end_offset))
                sections.append(
                    (
                        item_idx,
                        len(text),
                        start,
                        min(stop - start, _SECTION_CHARS),
                        len(pieces) - 1,
                    )
                )

        fields = [
            (name, np.int64)
            for name in ("item_nr", "item_length", "start", "length", "budget")
        ]
        self.sections = np.array(sections, fields)
        self.masks = np.zeros((len(sections), _CHARACTER_CLASSES), np.uint64)
        for masks, (item_idx, _, start, length, _) in zip(self.masks, sections):
            for character, mask in build_character_masks(
                self.items[item_idx].text[start : start + length]
            ).items():
                masks[ord(character) % _CHARACTER_CLASSES] |= mask

        self.uses = np.array(list(chain.from_iterable(postings.values())), np.int64)
        self.first_use = sizes_to_offsets(
            [len(posting_list) for posting_list in postings.values()]
        )
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_idx, piece in enumerate(postings):
            self.automaton.add_word(piece, piece_idx)
        self.automaton.make_automaton()

    def search(self, texts: list[str]) -> list[tuple[int, int | None, int]]:
        """Return (text index, item id, distance) for every item found in the normalised ``texts``."""
        distances = {}
        for text_idx, item_idx, bucket in self._suspects(texts):
            _, pattern, max_edits = self.items[item_idx]
            best_distance = distances.get((text_idx, item_idx), max_edits + 1)
            if best_distance:
                window = texts[text_idx][
                    max(0, bucket * len(pattern) - max_edits) : (bucket + 2)
                    * len(pattern)
                    + max_edits
                ]
                if (distance := substring_distance(pattern, window)) < best_distance:
                    distances[text_idx, item_idx] = distance
        return [
            (text_idx, self.items[item_idx].item_id, distance)
            for (text_idx, item_idx), distance in distances.items()
        ]

    def _suspects(self, texts: list[str]) -> set[tuple[int, int, int]]:
        """Return candidates as (text index, item index, bucket), where bucket is start offset // item length."""
        if not self.items:
            return set()
        joined = "\n".join(texts)
        char_classes = (
            np.frombuffer(joined.encode("utf-32-le"), np.uint32) % _CHARACTER_CLASSES
        ).astype(np.uint8)
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        candidates = set()
        for hits in batched(self.automaton.iter(joined), _HITS_PER_STEP):
            hit_ends, pieces = np.array(hits).T
            hit_indices, posting_indices = ragged_positions(
                self.first_use[pieces + 1] - self.first_use[pieces]
            )
            section_indices, end_offsets = self.uses[
                self.first_use[pieces[hit_indices]] + posting_indices
            ].T
            section_starts = hit_ends[hit_indices] - end_offsets
            is_match = self._sections_fit(section_indices, section_starts, char_classes)

            sections = self.sections[section_indices[is_match]]
            text_indices = (
                np.searchsorted(text_starts, hit_ends[hit_indices[is_match]], "right")
                - 1
            )
            item_starts = (
                section_starts[is_match] - sections["start"] - text_starts[text_indices]
            )
            buckets = item_starts // sections["item_length"]
            candidates.update(
                zip(
                    text_indices.tolist(),
                    sections["item_nr"].tolist(),
                    buckets.tolist(),
                )
            )
        return candidates

    def _sections_fit(
        self, section_indices: np.ndarray, starts: np.ndarray, char_classes: np.ndarray
    ) -> np.ndarray:
        """Return whether each section matches near the given position within its own edit limit."""
        lengths = self.sections["length"][section_indices]
        max_edits = self.sections["budget"][section_indices]
        window_starts = starts - max_edits
        mask_offsets = section_indices * _CHARACTER_CLASSES
        match_masks = (
            self.masks.take(
                mask_offsets + char_classes.take(window_starts + offset, mode="clip")
            )
            for offset in range((lengths + 2 * max_edits).max())
        )
        return substring_distances(lengths, match_masks) <= max_edits
