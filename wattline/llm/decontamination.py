"""Find passages of benchmark items in documents, allowing for edits.

Texts are embedded by random walks (Chakraborty, Goldenberg and Koucký 2016): at
each step a walk writes the short run of characters it stands on, and a random
function of step and run decides whether it moves on by one. Two walks that an edit has put out of
step soon meet again, so texts a few edits apart have embeddings that differ in few
places. One long walk would still lose most places to many edits, so a new walk
begins at every character, and an edit disturbs only the few walks that cross it.

Some places of each walk are sampled and hashed together. A window the size of an
item is a candidate if enough of its samples agree with the item's own. How many
must agree, and how long the runs are, follows from the wanted recall,
measured on copies of the items with as many random edits as are allowed. Every
candidate is then verified by its exact edit distance to the whole item. Items of
a few words leave no room for edits and are looked up as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from wattline.llm import text

#: Characters a walk writes at each step, from the most telling; shorter items need fewer.
RUNS = (6, 5, 4, 3, 2, 1)
#: Steps of a walk, and from one sampled place to the next; it moves on at every second step on average.
STEPS = 4
STRIDE = 2
#: Samples that must agree at least, unless the runs can't be any shorter.
LEAST_AGREEING = 6
#: Edited copies by which the agreement of items of similar length is measured.
TRIALS = 400
#: Items of fewer words are found only as they are.
LEAST_WORDS = 4
#: Scripts written without spaces between words; two characters of them count as a word.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
#: Items indexed and broadcast at a time; more items take more passes over the documents.
ITEMS_PER_PASS = 20_000
#: Passages compared with their items at once, and those gathered before, so that similar lengths meet.
COMPARED = 1024
GATHERED = 8192

#: Sampled keys for which a whole slice of text is searched at once; with more, as many more places agree by chance.
KEYS_PER_SLICE = 1 << 17
#: Fewest bytes of text searched at once.
LEAST_SLICE = 1 << 15

_FILTER_BITS = 22
#: Characters embedded at once, few enough for a processor's cache.
_PART = 1 << 15
_SPACE = 32
_SEPARATORS = np.array([c < 128 and not chr(c).isalnum() for c in range(129)])
_FACTOR = np.uint64(0x5851F42D4C957F2D)


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' characters, one space for each run of separators, and each text's offsets in them."""
    joined = " ".join([t or "" for t in texts] + [""])
    found = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    separators = _SEPARATORS[np.minimum(found, 128)]
    kept = ~separators
    kept[1:] |= ~separators[:-1]
    places = np.concatenate([[0], np.cumsum(kept)])
    bounds = np.cumsum([0] + [len(t or "") + 1 for t in texts])
    return np.where(separators, np.uint32(_SPACE), found)[kept], places[np.minimum(bounds, len(found))]


def sample_keys(letters: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """For the walk that begins at each position, a key of its sampled places and the position after all they show."""
    codes = text.mix(letters.astype(np.uint64))
    runs = codes.copy()
    for k in range(1, run):
        runs *= _FACTOR
        runs[: len(codes) - k] += codes[k:]
    runs ^= runs >> np.uint64(32)
    at = np.arange(len(runs))
    here = runs
    keys = runs.copy()
    for step in range(1, STEPS + 1):
        # Bit number `step` of a run's code is the random function that moves the walk.
        at += ((here >> np.uint64(step)) & np.uint64(1)).view(np.int64)
        here = runs.take(at, mode="clip")
        if step % STRIDE == 0:
            keys *= _FACTOR
            keys += here
    keys ^= keys >> np.uint64(32)
    keys *= _FACTOR
    at += run
    return keys, at


def _unspaced(letters: np.ndarray) -> np.ndarray:
    """Which characters belong to scripts without spaces."""
    return np.any([(letters >= first) & (letters <= last) for first, last in UNSPACED], axis=0)


def _word_count(letters: np.ndarray) -> int:
    return int((letters == _SPACE).sum() + 1 + _unspaced(letters).sum() // 2) if len(letters) else 0


def _as_text(letters: np.ndarray) -> str:
    return letters.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _edited(letters: np.ndarray, edits: int, random: np.random.Generator) -> np.ndarray:
    """The text with random characters replaced, lost and inserted."""
    places = random.choice(len(letters), edits, replace=False)
    kinds = random.integers(3, size=edits)
    changed = letters.copy()
    changed[places[kinds == 0]] = 0
    times = np.ones(len(letters), np.int64)
    times[places[kinds == 1]] = 0
    times[places[kinds == 2]] = 2
    copy = np.repeat(changed, times)
    # The second of two is the inserted one, a character unlike its neighbours.
    copy[np.cumsum(times)[places[kinds == 2]] - 1] = 0
    return copy


class _Samples:
    """The sampled keys of some items at every character, to be met by those of documents."""

    def __init__(self, run: int, items: list[int], letters: list[np.ndarray]) -> None:
        self.run = run
        keys, owners, offsets = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for item in items:
            found, ends = sample_keys(letters[item], run)
            inside = np.flatnonzero(ends <= len(found))
            keys.append(found[inside])
            owners.append(np.full(len(inside), item))
            offsets.append(inside)
        self.keys = np.concatenate(keys)
        order = np.argsort(self.keys, kind="stable")
        self.keys = self.keys[order]
        # An item and the place where it would start, in one number.
        self.starts = (np.concatenate(owners)[order] << 32) - np.concatenate(offsets)[order]
        #: How many equal keys follow, from each key on.
        self.times = np.searchsorted(self.keys, self.keys, side="right") - np.arange(len(self.keys))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def agreeing(self, letters: np.ndarray) -> np.ndarray:
        """Sorted (item << 32) + start of every sample that agrees; starts are moved up by 2 ** 31."""
        found = [np.zeros(0, np.int64)]
        for begin in range(0, len(letters), _PART):
            # The last walks of a part reach into the next one.
            keys = sample_keys(letters[begin : begin + _PART + self.run + STEPS], self.run)[0][:_PART]
            at = np.flatnonzero(self.filter.take((keys >> np.uint64(64 - _FILTER_BITS)).view(np.int64)))
            keys = keys[at]
            first = np.searchsorted(self.keys, keys, side="left")
            met = self.keys.take(first, mode="clip") == keys
            at, first = at[met], first[met]
            times = self.times[first]
            entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            found.append(self.starts[entry] + np.repeat(at + (begin + (1 << 31)), times))
        return np.sort(np.concatenate(found))


class ItemIndex:
    """A bounded set of items with what it takes to find them at the wanted recall.

    Items of the same words are searched as one; `ids` has the ids of each.
    """

    def __init__(self, ids: list, texts: list[str], max_distance: float, recall: float, seed: int = 7) -> None:
        same: dict[bytes, tuple[np.ndarray, list]] = {}
        for own, item_id in zip(map(_trimmed, texts), ids):
            same.setdefault(own.tobytes(), (own, []))[1].append(item_id)
        self.letters = [own for own, _ in same.values()]
        self.ids = [found for _, found in same.values()]
        self.lengths = np.array([len(own) for own in self.letters], np.int64)
        self.edits = (self.lengths * max_distance).astype(np.int64)
        #: How far apart agreeing samples may put the item's start; lost and inserted characters mostly cancel out.
        self.slack = np.minimum(self.edits, 2 * np.sqrt(self.edits).astype(np.int64))
        self.needed = np.ones(len(self.letters), np.int64)
        self.short: dict[str, list[int]] = {}
        random = np.random.default_rng(seed)
        classes: dict[int, list[int]] = {}
        for item, own in enumerate(self.letters):
            if _word_count(own) < LEAST_WORDS:
                if len(own):
                    self.short.setdefault(_as_text(own), []).append(item)
            else:
                classes.setdefault(int(4 * np.log2(len(own))), []).append(item)
        chosen: dict[int, list[int]] = {}
        for items in classes.values():
            for run in RUNS:
                agreeing = self._agreeing(items, run, recall, random)
                if agreeing >= LEAST_AGREEING:
                    break
            chosen.setdefault(run, []).extend(items)
            self.needed[items] = max(1, agreeing)
        self.samples = [_Samples(run, items, self.letters) for run, items in chosen.items()]
        # Unchanged copies are found in any case.
        for samples in self.samples:
            own = np.bincount((samples.starts + (1 << 31)) >> 32, minlength=len(self.letters))
            self.needed = np.where(own > 0, np.minimum(self.needed, np.maximum(own, 1)), self.needed)
        keys = sum(len(samples.keys) for samples in self.samples)
        #: Bytes of text to search at once, so that memory doesn't grow with the items.
        self.slice_bytes = max(LEAST_SLICE, text.SLICE_BYTES * KEYS_PER_SLICE // max(keys, KEYS_PER_SLICE))

    def _agreeing(self, items: list[int], run: int, recall: float, random: np.random.Generator) -> int:
        """The number of samples in which the wanted share of edited copies agree with their item."""
        counts = []
        taken = random.permutation(items)[:TRIALS].tolist()
        for item in taken:
            samples = _Samples(run, [item], self.letters)
            for _ in range(-(-TRIALS // len(taken))):
                copy = _edited(self.letters[item], int(self.edits[item]), random)
                found = samples.agreeing(copy) if len(copy) and len(samples.keys) else np.zeros(0, np.int64)
                within = np.searchsorted(found, found + self.slack[item], side="right") - np.arange(len(found))
                counts.append(within.max(initial=0))
        return int(np.quantile(counts, 1 - recall, method="lower"))

    def candidates(self, letters: np.ndarray) -> np.ndarray:
        """(item, character where it would start) wherever enough samples agree."""
        found = []
        for samples in self.samples:
            starts = samples.agreeing(letters)
            items = starts >> 32
            ends = np.arange(len(starts)) + self.needed[items] - 1
            dense = ends < len(starts)
            dense[dense] = starts[ends[dense]] - starts[dense] <= self.slack[items[dense]]
            previous = -1
            for at in np.flatnonzero(dense).tolist():
                if starts[at] > previous:
                    item = int(items[at])
                    previous = int(starts[at] + self.slack[item])
                    near = starts[at : starts.searchsorted(previous, side="right")] - starts[at]
                    found.append((item, int(starts[at] & 0xFFFFFFFF) - (1 << 31) + int(np.bincount(near).argmax())))
        return np.array(found, np.int64).reshape(-1, 2)


def passage_distances(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smallest edit distance between each item and any part of its passage (arrays of characters).

    All pairs advance through their passages together. Differences between
    neighbouring cells of the distance table are kept as bits, 64 characters of
    an item to a number (Myers 1999, Hyyrö 2003).
    """
    lengths = np.array([len(i) for i in items])
    distinct, same = {}, []
    for item in items:
        same.append(distinct.setdefault(id(item), (len(distinct), item))[0])
    owners = np.repeat(np.arange(len(distinct)), [len(i) for _, i in distinct.values()])
    letters = (owners << 32) | np.concatenate([i for _, i in distinct.values()]).astype(np.int64)
    places = np.concatenate([np.arange(len(i)) for _, i in distinct.values()])
    known, rows = np.unique(letters, return_inverse=True)
    blocks = (int(lengths.max()) + 63) // 64
    # Where each item has each of its characters; the last row is for characters it lacks.
    having = np.zeros((blocks, len(known) + 1), np.uint64)
    np.bitwise_or.at(having, (places // 64, rows), np.uint64(1) << (places % 64).astype(np.uint64))
    across = np.full((max(len(p) for p in passages), len(items)), len(known))
    for column, (owner, passage) in enumerate(zip(same, passages)):
        wanted = (owner << 32) | passage.astype(np.int64)
        found = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        across[: len(passage), column] = np.where(known[found] == wanted, found, len(known))
    one, top = np.uint64(1), np.uint64(63)
    final, bit = (lengths - 1) // 64, ((lengths - 1) % 64).astype(np.uint64)
    ends = [final == block for block in range(blocks)]
    more = np.full((blocks, len(items)), ~np.uint64(0))
    less = np.zeros((blocks, len(items)), np.uint64)
    costs, best = lengths.copy(), lengths.copy()
    for characters_here in across:
        rises = falls = np.zeros(len(items), np.uint64)
        for block in range(blocks):
            up, down, equal = more[block], less[block], having[block].take(characters_here)
            vertical = equal | down
            equal |= falls
            horizontal = (((equal & up) + up) ^ up) | equal
            rising, falling = down | ~(horizontal | up), up & horizontal
            if ends[block].any():
                change = ((rising >> bit) & one).view(np.int64) - ((falling >> bit) & one).view(np.int64)
                costs += change * ends[block]
            carried = rising >> top, falling >> top
            rising = (rising << one) | rises
            falling = (falling << one) | falls
            rises, falls = carried
            more[block] = falling | ~(vertical | rising)
            less[block] = rising & vertical
        np.minimum(best, costs, out=best)
    return best


def _trimmed(value: str) -> np.ndarray:
    """The text's characters without separators at its ends."""
    found, _ = characters([value])
    inside = np.flatnonzero(found != _SPACE)
    return found[inside[0] : inside[-1] + 1] if len(inside) else found[:0]


def _openings(letters: np.ndarray) -> np.ndarray:
    """Where words begin."""
    return np.flatnonzero((letters != _SPACE) & (np.concatenate([[_SPACE], letters[:-1]]) == _SPACE))


def _short_items(items: ItemIndex) -> ahocorasick.Automaton | None:
    automaton = ahocorasick.Automaton()
    for own, numbers in items.short.items():
        automaton.add_word(own, (len(own), numbers))
    if items.short:
        automaton.make_automaton()
    return automaton if items.short else None


def _exact_places(automaton: ahocorasick.Automaton, ids: pa.Array, letters: np.ndarray, bounds: np.ndarray) -> list[tuple]:
    """Places of short items as (id, item, first word, distance 0); they begin and end with whole words."""
    # A space on both sides makes every edge a pair of neighbours, which one word holds only if neither is a space.
    padded = np.concatenate([[_SPACE], letters, [_SPACE]])
    loose = (padded == _SPACE) | _unspaced(padded)
    edge = loose[1:] | loose[:-1]
    openings, places = _openings(letters), []
    for last, (length, items) in automaton.iter(_as_text(letters)):
        start = last - length + 1
        row = int(np.searchsorted(bounds, start, side="right")) - 1
        if edge[start] and edge[last + 1] and last < bounds[row + 1]:
            word = int(np.searchsorted(openings, start, side="right") - np.searchsorted(openings, bounds[row])) - 1
            places += [(ids[row].as_py(), item, word, 0) for item in items]
    return places


def _passages(items: ItemIndex, ids: pa.Array, letters: np.ndarray, bounds: np.ndarray) -> list[tuple]:
    """Candidates as (row, id, item, start, first word, characters around the place); rows are numbered in this slice."""
    openings = _openings(letters)
    if not len(openings):
        return []
    item, start = items.candidates(letters).T
    # The row is that of the middle, so that a lost beginning doesn't change it.
    row = np.searchsorted(bounds, np.clip(start + items.lengths[item] // 2, 0, len(letters) - 1), side="right") - 1
    slack = items.edits[item] + items.slack[item]
    begin = np.maximum(bounds[row], start - slack)
    end = np.minimum(bounds[row + 1], start + items.lengths[item] + slack)
    # The word that begins closest to the start.
    middles = (openings[1:] + openings[:-1]) // 2
    first, last = np.searchsorted(openings, bounds[row]), np.searchsorted(openings, bounds[row + 1]) - 1
    word = np.maximum(np.minimum(np.searchsorted(middles, start), last) - first, 0)
    owners = ids.take(pa.array(row)).to_pylist()
    return [
        (*place, letters[b:e].copy())
        for *place, b, e in zip(row.tolist(), owners, item.tolist(), start.tolist(), word.tolist(), begin.tolist(), end.tolist())
    ]


def _verified(items: ItemIndex, found: list[tuple], max_distance: float) -> list[tuple]:
    """Places as (id, item, first word, distance); those of an item in a row don't overlap."""
    # Passages of similar length are compared at once.
    found = sorted(found, key=lambda f: items.lengths[f[-4]])
    close = []
    for first in range(0, len(found), COMPARED):
        group = found[first : first + COMPARED]
        distances = passage_distances([items.letters[f[-4]] for f in group], [f[-1] for f in group]).tolist()
        close += [(d, *f[:-1]) for d, f in zip(distances, group) if d <= max_distance * items.lengths[f[-4]]]
    taken: dict[tuple, list[int]] = {}
    places = []
    for distance, row, owner, item, start, word in sorted(close, key=lambda c: (c[0], c[1], c[3], c[4])):
        others = taken.setdefault((row, item), [])
        if all(abs(start - other) >= (items.lengths[item] + 1) // 2 for other in others):
            others.append(start)
            places.append((owner, item, word, distance))
    return places


def _finder(index: Broadcast, max_distance: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        short = _short_items(items)
        waiting: list[tuple] = []
        exact: list[tuple] = []

        def places() -> pa.RecordBatch:
            found = [
                (owner, item_id, item, word, distance)
                for owner, item, word, distance in _verified(items, waiting, max_distance) + exact
                for item_id in items.ids[item]
            ]
            owner, item_id, item, word, distance = zip(*found) if found else ((),) * 5
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(owner, pa.int64()),
                    pa.array(item_id, pa.int64()),
                    pa.array(word, pa.int64()),
                    pa.array(distance, pa.int64()),
                    pa.array([1 - d / len(items.letters[i]) for i, d in zip(item, distance)], pa.float64()),
                ],
                ["id", "item_id", "start_word", "distance", "similarity"],
            )

        for number, batch in enumerate(text.slices(batches, "text", items.slice_bytes)):
            letters, bounds = characters(batch.column("text").to_pylist())
            waiting += [((number, row), *rest) for row, *rest in _passages(items, batch.column("id"), letters, bounds)]
            if short:
                exact += _exact_places(short, batch.column("id"), letters, bounds)
            if len(waiting) + len(exact) >= GATHERED:
                yield places()
                waiting.clear()
                exact.clear()
        yield places()

    return find


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    max_distance: float = 0.25,
    recall: float = 0.95,
) -> DataFrame:
    """One row per document and place where a whole benchmark item occurs, edits allowed.

    Returns the document's id, item_id, start_word (the word at which the item
    begins, give or take the edits), distance (edit distance in characters
    between the item and the closest part of the passage, words joined by one
    space, case and punctuation ignored) and similarity (1 - distance / item
    length). A place counts when the distance is at most max_distance of the
    item's length. Of passages with that many random edits, about the share
    `recall` is found; of those with fewer, more; unchanged copies always.

    Null and empty texts match nothing. Items of fewer than four words are found
    where exactly their words stand; in scripts without spaces, two characters
    count as a word and an item may stand anywhere. Equal items are reported each. Items are taken in
    passes of a bounded number, so any number of them can be searched. Other
    columns are ignored.
    """
    wanted = items.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_id_col).cast("long").alias("item"), F.lower(F.col(item_text_col)).alias("text")
    )
    passes = max(1, -(-wanted.select("text").distinct().count() // ITEMS_PER_PASS))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.lower(F.col(text_col)).alias("text"))
    found = None
    for number in range(passes):
        part = wanted.where(F.expr(f"pmod(xxhash64(text), {passes})") == number).orderBy("item", "text").collect()
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex([r["item"] for r in part], [r["text"] for r in part], max_distance, recall)
        )
        hits = source.mapInArrow(
            _finder(index, max_distance), "id long, item_id long, start_word long, distance long, similarity double"
        )
        found = hits if found is None else found.unionByName(hits)
    return found.withColumnRenamed("id", id_col)


def without_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", **options: float) -> DataFrame:
    """The documents in which no benchmark item occurs.

    Documents are told apart by a hash of their texts, so ids may be null or
    repeated. Those without a text are kept.
    """
    hashed = docs.select(F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    found = find_passages(hashed, items, id_col="hash", **options).select("hash").distinct()
    return docs.join(found, F.xxhash64(docs[text_col]) == found["hash"], "left_anti").select(docs.columns)
