"""Finding benchmark items in documents, small edits included.

An item may differ from the document by a number of edits that grows with its
length.  It is cut into one piece more than that, so at least one piece must
stand in the document unchanged.  An automaton finds all pieces of all items
in one pass over a text, and Myers' bit-parallel edit distance decides around
each hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text of the items that are searched for in one pass over the documents.
PASS_CHARS = 20_000_000


def contaminated_documents(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    edit_rate: float = 0.06,
    exact_below: int = 30,
) -> DataFrame:
    """For every document the items it holds, up to ``edit_rate`` edits per character of the item.

    Case and white space are evened out first.  Items shorter than
    ``exact_below`` characters must stand in the document unchanged and as
    whole words, as little would be left of them behind an edit.  Null and
    empty items match nothing; a null text holds no item.  Returns one row per document: the id column,
    ``item_ids`` (sorted and distinct) and ``kept`` (true if there are none).
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = texts.select("id", "text", F.array().cast("array<long>").alias("item_ids"))
    for block in _item_blocks(items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))):
        found = found.mapInArrow(_searcher(block, edit_rate, exact_below), "id long, text string, item_ids array<long>")
    return found.select(F.col("id").alias(id_col), F.array_sort(F.array_distinct("item_ids")).alias("item_ids"), (F.size("item_ids") == 0).alias("kept"))


def drop_contaminated(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep the documents that hold no item, all columns as they are."""
    found = contaminated_documents(documents, items, id_col, text_col, **options)
    dropped = found.where(~F.col("kept")).select(F.col(id_col).alias("_dropped_id")).distinct()
    return documents.join(dropped, documents[id_col] == dropped["_dropped_id"], "left_anti")


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items with evened-out texts, in blocks of bounded size."""
    block, chars = [], 0
    for row in items.where("item IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        text = evened(row["text"])
        if text:
            block.append((row["item"], text))
            chars += len(text)
        if chars >= PASS_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def evened(text: str) -> str:
    return " ".join(text.lower().split())


def _searcher(items: list[tuple[int, str]], edit_rate: float, exact_below: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(items, edit_rate, exact_below)
        for batch in batches:
            before = batch.column("item_ids").to_pylist()
            found = [own + finder.items_in(text.as_py() or "") for own, text in zip(before, batch.column("text"), strict=True)]
            yield pa.record_batch([batch.column("id"), batch.column("text"), pa.array(found, pa.list_(pa.int64()))], names=["id", "text", "item_ids"])

    return search


class ItemFinder:
    def __init__(self, items: list[tuple[int, str]], edit_rate: float, exact_below: int = 0):
        import ahocorasick

        self._exact_below = exact_below
        self._items = [(ident, text, int(len(text) * edit_rate) if len(text) >= exact_below else 0) for ident, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, errors) in enumerate(self._items):
            cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                places.setdefault(text[a:b], []).append((number, a))
        self._pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self._pieces.add_word(piece, (len(piece), where))
        self._pieces.make_automaton()

    def items_in(self, text: str) -> list[int]:
        """Ids of the items that the text holds within their error budget."""
        text = evened(text)
        begins: dict[int, set[int]] = {}  # per item, where it would start by the pieces found
        for last, (length, where) in self._pieces.iter(text):
            for number, offset in where:
                begins.setdefault(number, set()).add(last - length + 1 - offset)
        found: set[int] = set()
        for number, places in begins.items():
            ident, item, errors = self._items[number]
            if len(item) < self._exact_below:
                if any(stands_alone(text, begin, begin + len(item)) for begin in places):
                    found.add(ident)
                continue
            for start, end in merged_windows(places, len(item), errors):
                if ident in found:
                    break
                window = text[start:end]
                if item in window or within_distance(item, window, errors):
                    found.add(ident)
        return sorted(found)


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across the ends of a part of the text."""
    return not (start and text[start - 1 : start + 1].isalnum() or text[end - 1 : end + 1].isalnum() and end < len(text))


def merged_windows(begins: set[int], length: int, errors: int) -> list[tuple[int, int]]:
    """Where an item of this length can lie around its presumed starts, overlaps joined so that no text is searched twice."""
    windows: list[tuple[int, int]] = []
    for begin in sorted(begins):
        start, end = max(0, begin - errors), begin + length + errors
        if windows and start <= windows[-1][1]:
            windows[-1] = (windows[-1][0], end)
        else:
            windows.append((start, end))
    return windows


def within_distance(pattern: str, text: str, errors: int) -> bool:
    """Whether some part of the text is at most ``errors`` edits from the pattern (Myers, 1999)."""
    size = len(pattern)
    places: dict[str, int] = {}
    for k, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << k
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size  # vertical differences of +1 and -1, and the last row's value
    for char in text:
        equal = places.get(char, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        plus = down | (full & ~(horizontal | up))
        minus = up & horizontal
        if plus & top:
            score += 1
        elif minus & top:
            score -= 1
        plus, minus = plus << 1 & full, minus << 1 & full
        up = minus | (full & ~(vertical | plus))
        down = plus & vertical
        if score <= errors:
            return True
    return size <= errors
