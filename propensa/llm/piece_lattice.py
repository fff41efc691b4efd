"""Best and n-best segmentations of texts into the pieces of a SentencePiece model.

All ways to cut a text into pieces form a lattice.  A forward Viterbi pass finds
the best score up to every place.  A-star search then goes backwards from the
end; what is left to the start has exactly the forward score, so complete
segmentations come out best first.

A text falls into units wherever no piece holds both neighbouring characters:
before most spaces, around digits, at line ends.  The segmentations of units
don't depend on each other.  Units are segmented once and remembered, and the
forward pass takes many new ones side by side.

The best segmentation is the one whose pieces' scores have the largest sum.  That
is what a unigram model's own encoder gives, too.  The encoder of a BPE model
merges greedily instead, so its ids differ.  Those are what a language model that
uses the vocabulary expects, so they are returned beside the best segmentations.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm.text_rows import SLICE_BYTES, slices

SPACE = "▁"  # how pieces write a space
OWN_SPACE_SIGN = "\ud800"  # stands for that sign where a text has it itself; no valid text has this one
LEAD = "\ue000"  # put before a unit that the model's own encoder shall see as the middle of a text
REMEMBERED = 200_000
BEST = 4

# Units that go side by side, and the length from which one is segmented on its own.
SIDE_BY_SIDE, LONG_UNIT = 4096, 48


class PieceTrie:
    """Prefixes of all pieces as numbered nodes; 0 is the empty one."""

    def __init__(self, pieces: dict[str, tuple[int, float]]) -> None:
        node_of = {"": 0}
        steps = []
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in node_of:
                    node_of[piece[:end]] = len(node_of)
                    steps.append((node_of[piece[: end - 1]] << 21 | ord(piece[end - 1]), node_of[piece[:end]]))
        self.step, self.to = np.array(sorted(steps), np.int64).reshape(-1, 2).T.copy()
        self.id = np.full(len(node_of), -1, np.int32)
        self.score = np.zeros(len(node_of))
        for piece, (i, score) in pieces.items():
            self.id[node_of[piece]], self.score[node_of[piece]] = i, score

    def next(self, node: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The nodes one letter on, -1 where no piece goes on like this."""
        step = node << 21 | letter
        at = np.minimum(np.searchsorted(self.step, step), len(self.step) - 1)
        return np.where(self.step[at] == step, self.to[at], -1)


class Neighbours:
    """Which characters follow each other inside any piece."""

    def __init__(self, pieces: dict[str, tuple[int, float]]) -> None:
        pairs = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        letters = sorted(set().union(*pairs))
        self.number = np.zeros(0x110000, np.int32)  # 0: in no pair
        self.number[[ord(x) for x in letters]] = np.arange(1, len(letters) + 1)
        self.joined = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        for a, b in pairs:
            self.joined[self.number[ord(a)], self.number[ord(b)]] = True

    def apart(self, text: str) -> np.ndarray:
        """For each character of a text but the first: whether no piece holds it and the one before."""
        number = self.number[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
        return ~self.joined[number[:-1], number[1:]]


class Remembered:
    """Units with their score, how far the next segmentation is behind, and two lists of ids: best and own."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.score, self.behind = np.zeros(0), np.zeros(0)
        self.ids = [(np.zeros(0, "<u4"), np.zeros(1, np.int64))] * 2  # all ids in a row, and where each unit's start

    def add(self, units: list[tuple[str, tuple[bytes, float, float]]], own: list[bytes]) -> None:
        first = len(self.number)
        self.number.update((u, i) for i, (u, _) in enumerate(units, first))
        self.score = np.append(self.score, [x[1] for _, x in units])
        self.behind = np.append(self.behind, [x[2] for _, x in units])
        for kind, new in enumerate(([x[0] for _, x in units], own)):
            ids, starts = self.ids[kind]
            self.ids[kind] = (np.append(ids, np.frombuffer(b"".join(new), "<u4")),
                              np.append(starts, starts[-1] + np.cumsum([len(x) // 4 for x in new], dtype=np.int64)))

    def numbers(self, units: list[str]) -> np.ndarray:
        """Their places in the other tables, -1 for unknown ones."""
        return np.fromiter(map(self.number.get, units, repeat(-1)), np.int64, len(units))

    def listed(self, kind: int, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``units`` in a row, and where each one's start (and the last one's end)."""
        ids, starts = self.ids[kind]
        size = starts[units + 1] - starts[units]
        ends = np.append(0, np.cumsum(size))
        return ids[np.arange(ends[-1]) + np.repeat(starts[units] - ends[:-1], size)], ends


class PieceModel:
    """Pieces and their scores; characters without a piece become one piece for each byte."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.text = [model.id_to_piece(i) for i in range(len(model))]
        usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.pieces = {self.text[i]: (i, model.get_score(i)) for i in usual}
        self.bytes = {int(self.text[i][3:5], 16): i for i in range(len(model)) if model.is_byte(i)}
        self.longest = max(map(len, self.pieces))
        self.unknown = min(s for _, s in self.pieces.values()) - 10
        self.trie = PieceTrie(self.pieces)
        self.letters = {p for p in self.pieces if len(p) == 1}
        self.neighbours = Neighbours(self.pieces)
        self.encoder, self.lead = model, len(model.encode(LEAD))
        self.known = Remembered()
        self.chosen: dict[tuple[str, int], list[tuple[float, bytes]]] = {}

    def edges(self, unit: str, end: int) -> Iterator[tuple[int, float]]:
        """Where pieces that end at ``end`` start, and their scores."""
        for start in range(max(0, end - self.longest), end):
            found = self.pieces.get(unit[start:end])
            if found:
                yield start, found[1]
        if unit[end - 1] not in self.pieces:
            yield end - 1, self.unknown

    def ids(self, piece: str) -> list[int]:
        found = self.pieces.get(piece)
        if found:
            return [found[0]]
        return [self.bytes[b] for b in piece.replace(OWN_SPACE_SIGN, SPACE).encode()]

    def forward(self, unit: str) -> tuple[list[float], list[float], list[int]]:
        """For every place the best score up to it, the second best, and where the best one's last piece starts."""
        best, second, back = [0.0], [float("-inf")], [0]
        pieces, longest = self.pieces, self.longest
        for end in range(1, len(unit) + 1):
            first = other = float("-inf")
            at = end - 1
            for start in range(end - longest if end > longest else 0, end):
                found = pieces.get(unit[start:end])
                if found is None:
                    if start < end - 1:
                        continue
                    score = self.unknown
                else:
                    score = found[1]
                total = best[start] + score
                if total > first:
                    other, first, at = max(first, second[start] + score), total, start
                else:
                    other = max(other, total)
            best.append(first)
            second.append(other)
            back.append(at)
        return best, second, back

    def segment(self, unit: str) -> tuple[bytes, float, float]:
        """Ids of the best segmentation (little-endian 32-bit), its score, and how far the next one is behind."""
        best, second, back = self.forward(unit)
        cuts = [len(unit)]
        while cuts[-1]:
            cuts.append(back[cuts[-1]])
        ids = [i for end, start in zip(cuts[-2::-1], cuts[:0:-1], strict=True) for i in self.ids(unit[start:end])]
        return np.array(ids, "<u4").tobytes(), best[-1], best[-1] - second[-1]

    def segment_all(self, units: list[str]) -> Iterator[tuple[str, tuple[bytes, float, float]]]:
        """Each unit with its ``segment``."""
        short = []
        for unit in units:
            if len(unit) < LONG_UNIT and self.letters.issuperset(unit):
                short.append(unit)
            else:
                yield unit, self.segment(unit)
        short.sort(key=len, reverse=True)
        for i in range(0, len(short), SIDE_BY_SIDE):
            yield from self._side_by_side(short[i : i + SIDE_BY_SIDE])

    def _side_by_side(self, units: list[str]) -> Iterator[tuple[str, tuple[bytes, float, float]]]:
        """``segment`` of units in descending order of length, all of whose characters are pieces.

        Row p of each table is about place p of every unit.
        """
        sizes = np.array([len(u) for u in units])
        longest = sizes[0]
        reach = [int((sizes >= p).sum()) for p in range(longest + 1)]  # units with a place p come first
        letters = np.zeros((len(units), longest), np.int64)
        letters[np.arange(longest) < sizes[:, None]] = np.frombuffer("".join(units).encode("utf-32-le"), "<u4")
        letters = letters.T.copy()
        best = np.full((longest + 1, len(units)), -np.inf)
        second, back, last = best.copy(), np.zeros(best.shape, np.int32), np.zeros(best.shape, np.int32)
        best[0] = 0
        for start in range(longest):
            unit = np.arange(reach[start + 1])
            node = np.zeros(len(unit), np.int64)
            for end in range(start + 1, longest + 1):
                within = np.searchsorted(unit, reach[end])
                unit = unit[:within]
                node = self.trie.next(node[:within], letters[end - 1, unit])
                unit, node = unit[node >= 0], node[node >= 0]
                if not len(unit):
                    break
                piece = self.trie.id[node]
                u, score = unit[piece >= 0], self.trie.score[node[piece >= 0]]
                total, first = best[start, u] + score, best[end, u]
                second[end, u] = np.maximum(np.maximum(second[end, u], np.minimum(first, total)), second[start, u] + score)
                better = total > first
                u = u[better]
                best[end, u], back[end, u], last[end, u] = total[better], start, piece[piece >= 0][better]

        unit, place, found = np.arange(len(units)), sizes, []
        while len(unit):
            found.append((unit, place, last[place, unit]))
            place = back[place, unit]
            unit, place = unit[place > 0], place[place > 0]
        unit, place, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        ids = piece[np.lexsort((place, unit))].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(unit))
        score = best[sizes, np.arange(len(units))]
        behind = score - second[sizes, np.arange(len(units))]
        starts = [0, *ends[:-1].tolist()]
        for u, a, b, x, y in zip(units, starts, ends.tolist(), score.tolist(), behind.tolist(), strict=True):
            yield u, (ids[a:b], x, y)

    def n_best(self, unit: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a unit, or all if there are fewer, best first."""
        best, _, _ = self.forward(unit)
        # of equal scores the one closest to the start goes on, so ties don't widen the search
        queue, out, tie = [(round(-best[-1], 6), len(unit), 0, 0.0, None)], [], 0
        while queue and len(out) < n:
            _, at, _, behind, pieces = heapq.heappop(queue)
            if not at:
                ids = []
                while pieces:
                    ids += self.ids(pieces[0])
                    pieces = pieces[1]
                out.append((behind, ids))
                continue
            for start, score in self.edges(unit, at):
                tie += 1
                score += behind
                heapq.heappush(queue, (round(-best[start] - score, 6), start, tie, score, (unit[start:at], pieces)))
        return out

    def choices(self, unit: str, n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a unit: how far each is behind the best one, and its ids."""
        found = self.chosen.get((unit, n))
        if found is None:
            best = self.n_best(unit, n)
            found = self.chosen[unit, n] = [(best[0][0] - score, np.array(ids, "<u4").tobytes()) for score, ids in best]
        return found

    def own_ids(self, units: list[tuple[str, tuple[bytes, float, float]]]) -> list[bytes]:
        """What the model's own encoder gives for segmented units inside a text; single characters have one way only."""
        long = [u.replace(SPACE, " ") for u, _ in units if len(u) > 1]
        found = iter(self.encoder.encode([LEAD + u for u in long], num_threads=1) if long else [])
        return [np.array(next(found)[self.lead :], "<u4").tobytes() if len(u) > 1 else ids for u, (ids, _, _) in units]

    def encode_all(self, texts: list[str], n: int = BEST) -> list[tuple[bytes, list[bytes], list[float]]]:
        """For each text the ids of the model's own encoder, those of the ``n`` best segmentations, and their scores."""
        texts = [SPACE + t.replace(SPACE, OWN_SPACE_SIGN).replace(" ", SPACE) if t else "" for t in texts]
        bounds, whole = np.cumsum([0, *map(len, texts)]), "".join(texts)
        if not whole:
            return [(b"", [b""], [0.0])] * len(texts)
        cut = np.append(True, self.neighbours.apart(whole))
        cut[bounds[bounds < len(whole)]] = True
        starts = np.flatnonzero(cut)
        bounds = np.searchsorted(starts, bounds)
        places = [*starts.tolist(), len(whole)]
        units = [whole[a:b] for a, b in zip(places, places[1:], strict=False)]
        numbers = self._remember(units)
        own, own_ends = self.known.listed(1, numbers)
        best, ends = self.known.listed(0, numbers)
        score, behind = self.known.score[numbers], self.known.behind[numbers]
        out = []
        for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
            ways = self._ways(units, behind[a:b], a, n)
            total = float(score[a:b].sum())
            out.append((own[own_ends[a] : own_ends[b]].tobytes(), _written(best, ends, a, b, ways), [total - x for x, _ in ways]))
        return out

    def _remember(self, units: list[str]) -> np.ndarray:
        """Numbers of the units, all of which are known then."""
        numbers = self.known.numbers(units)
        missing = np.flatnonzero(numbers < 0)
        if not len(missing):
            return numbers
        new = {units[i] for i in missing.tolist()}
        if len(self.known.number) + len(new) > REMEMBERED:
            self.known, new, missing = Remembered(), set(units), np.arange(len(units))
            self.chosen.clear()
        segmented = list(self.segment_all(list(new)))
        self.known.add(segmented, self.own_ids(segmented))
        numbers[missing] = self.known.numbers([units[i] for i in missing.tolist()])
        return numbers

    def _ways(self, units: list[str], behind: np.ndarray, first: int, n: int) -> list[tuple[float, tuple[tuple[int, bytes], ...]]]:
        """The ``n`` best segmentations of a text whose units start at ``first``: how far each is behind the best one,
        and the ids of the units in which they may differ, in order.

        Those are the n - 1 units whose next choice is closest.  A change elsewhere is no better than a change of
        any one of them, and these are n - 1 ways already.
        """
        close = np.arange(len(behind))
        if len(behind) >= n > 1:
            limit = np.partition(behind, n - 2)[n - 2]
            close = np.flatnonzero(behind < limit)
            close = np.sort(np.append(close, np.flatnonzero(behind == limit)[: n - 1 - len(close)]))
        ways: list[tuple[float, tuple[tuple[int, bytes], ...]]] = [(0.0, ())]
        for place in (first + close[: n - 1]).tolist():
            choices = self.choices(units[place], n)
            ways = heapq.nsmallest(n, ((a + b, (*chosen, (place, ids))) for a, chosen in ways for b, ids in choices),
                                   key=itemgetter(0))
        return ways


def _written(best: np.ndarray, ends: np.ndarray, a: int, b: int, ways: list[tuple[float, tuple[tuple[int, bytes], ...]]]) -> list[bytes]:
    """Ids of the units from ``a`` to ``b`` in each way; all ways set the same units."""
    places = [place for place, _ in ways[0][1]]
    same = [best[ends[x] : ends[y]].tobytes() for x, y in zip([a, *(p + 1 for p in places)], [*places, b], strict=True)]
    return [b"".join(chain(*zip(same, (ids for _, ids in chosen), strict=False), same[-1:])) for _, chosen in ways]


@lru_cache(maxsize=2)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


@lru_cache(maxsize=2)
def _plain_pieces(path: str) -> pa.Array:
    """The bytes that each id stands for."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    text = [model.id_to_piece(i) for i in range(len(model))]
    return pa.array([bytes([int(t[3:5], 16)]) if model.is_byte(i) else t.replace(SPACE, " ").encode()
                     for i, t in enumerate(text)], pa.large_binary())


def _decoded(pieces: pa.Array, ids: np.ndarray) -> bytes:
    """The text that was cut into ``ids``, in UTF-8, without the space that was put before it."""
    if not len(ids):
        return b""
    found = pieces.take(pa.array(ids))
    _, ends, data = found.buffers()
    return data[1 : int(np.frombuffer(ends, np.int64)[len(ids)])].to_pybytes()


def _texts(ids: pa.Array, model_path: str) -> pa.Array:
    pieces = _plain_pieces(model_path)
    texts = [_decoded(pieces, np.frombuffer(x.as_buffer(), "<u4")) if x.is_valid else None for x in ids]
    return pa.array(texts, pa.binary()).cast(pa.string())


def encode_pieces(docs: DataFrame, model_path: str, n: int = BEST, decoded: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` that the model's own encoder gives each text (little-endian 32-bit integers), ``best_ids``
    of its ``n`` best segmentations and their ``scores``, best first; fewer if there are no more.

    With ``decoded`` there is also ``text``, made from ``ids`` alone, so that a
    run can be checked without sending the ids to a second function.

    ``model_path`` must be readable in every task.  A null text counts as
    empty: one segmentation without ids and with a score of 0.  Where a text
    holds the sign by which pieces write a space, its bytes are encoded, so
    that it comes back as it was; the model's own encoder takes it for a space.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_path)
        for part in slices(batches, max_bytes=SLICE_BYTES // 4):
            own, best, scores = zip(*model.encode_all(part.column("text").to_pylist(), n), strict=True)
            columns = {"doc_id": part.column("doc_id").cast(pa.int64()), "ids": pa.array(own, pa.binary()),
                       "best_ids": pa.array(best, pa.list_(pa.binary())), "scores": pa.array(scores, pa.list_(pa.float64()))}
            if decoded:
                columns["text"] = _texts(columns["ids"], model_path)
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encoded, "doc_id long, ids binary, best_ids array<binary>, scores array<double>" + ", text string" * decoded)


def decoder(model_path: str) -> Callable[[Column], Column]:
    """A function of a column of ids that gives the text again, exactly as it was; null for null."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        return _texts(ids, model_path)

    return decoded
