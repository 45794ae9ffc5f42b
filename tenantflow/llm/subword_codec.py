"""Encode texts with a SentencePiece vocabulary by a streaming search, and decode them again.

The search never needs a whole text. Where no piece spans two neighbouring characters,
all surviving paths meet, so the ids up to there are final; texts are cut at these places, and
equal parts are searched once. A text of any length is read through a window of ``MAX_CHARS``
characters that ends at such a place, so beside the text only its ids are held whole. Within a part without such a place only a window
as long as the longest piece is retained, and ids are committed as soon as the backpointers
of all surviving paths lead to one boundary.

Pieces with probabilities are chosen by Viterbi search. A vocabulary trained by merging has ranks
instead. Then the search steps from one piece to the next only if merging would leave the two apart;
just one path does so, and its ids are those of merging the whole text. Characters outside the
vocabulary become byte pieces, so decoding returns the exact text. Null and empty texts have no ids. Repeated rows are encoded each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.common import small_batches
from tenantflow.llm.text_arrays import mix, prefix_hash, span_hash

BLANK = 0x2581          # what the vocabulary writes for a space
LITERAL_BLANK = 0x110000  # that very character in a text; never part of a piece
BYTE_COST = 30.0
MAX_CHARS = 2_000_000
MATRIX = 48             # longer parts are searched one by one


@dataclass
class Merges:
    """How merging builds each piece, by id; the last entry stands for characters outside the vocabulary."""

    time: np.ndarray    # even, smaller for pairs that are merged earlier; 0 for single characters
    size: np.ndarray    # in characters
    left: np.ndarray    # the two pieces merged last
    right: np.ndarray

    @staticmethod
    def build(pieces: list[str], ranks: dict[str, int], ids: dict[str, int]) -> "Merges":
        time, size, left, right = (np.full(len(pieces) + 1, v, np.int64) for v in (0, 1, -1, -1))
        for piece, i in ids.items():
            parts = list(piece)
            while len(parts) > 1:
                rank, at = min((ranks.get(a + b, len(pieces)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == len(pieces):
                    break
                last = parts[at:at + 2]
                parts[at:at + 2] = ["".join(last)]
            size[i] = len(piece)
            if len(parts) > 1:
                time[i] = -1  # merging never builds it, so it is never a step
            elif len(piece) > 1:
                time[i], left[i], right[i] = 2 * ranks[piece] + 2, ids.get(last[0], -1), ids.get(last[1], -1)
        return Merges(time, size, left, right)


@dataclass
class Vocabulary:
    """Pieces by hash, with their cost, and the pairs of characters that some piece holds together."""

    pieces: list[str]
    byte_ids: np.ndarray    # id of the piece for each byte
    hashes: np.ndarray      # sorted
    ids: np.ndarray
    costs: np.ndarray
    pairs: np.ndarray       # sorted
    longest: int
    merges: Merges | None = None

    def __post_init__(self) -> None:
        # The first bits of a hash lead straight to its place; places shared by several pieces are searched.
        slot = (self.hashes >> np.uint64(42)).astype(np.int64)
        self.place = np.zeros(1 << 22, np.int32)
        self.place[slot] = np.arange(len(slot))
        self.crowded = np.zeros(1 << 22, bool)
        self.crowded[slot[1:][slot[1:] == slot[:-1]]] = True
        # Pairs of pieces judged before, twice their key plus the verdict; a new pair takes the place of an old one.
        self.judged = np.full(1 << 18, -1, np.int64)

    @staticmethod
    def load(model_file: str) -> "Vocabulary":
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_file=model_file)
        n = sp.get_piece_size()
        pieces = [sp.id_to_piece(i) for i in range(n)]
        scores = np.array([sp.get_score(i) for i in range(n)])
        byte_ids = np.zeros(256, np.int32)
        normal = []
        for i, p in enumerate(pieces):
            if sp.is_byte(i):
                byte_ids[int(p[3:5], 16)] = i
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                normal.append(i)
        ranked = np.all(scores[normal] == np.round(scores[normal]))
        merges = None
        if ranked:
            order = np.argsort(-scores[normal], kind="stable")
            ranks = {pieces[normal[k]]: r for r, k in enumerate(order.tolist())}
            merges = Merges.build(pieces, ranks, {pieces[i]: i for i in normal})
            normal = [i for i in normal if merges.time[i] >= 0]
        costs = np.zeros(len(normal)) if ranked else -scores[normal]
        codes = [np.array([ord(c) for c in pieces[i]], np.uint32) for i in normal]
        hashes = np.array([span_hash(prefix_hash(c), np.zeros(1, int), np.array([len(c)]))[0] for c in codes], np.uint64)
        order = np.argsort(hashes)
        pairs = np.unique(np.concatenate([_pairs(c) for c in codes]))
        return Vocabulary(pieces, byte_ids, hashes[order], np.array(normal, np.int32)[order], costs[order], pairs,
                          max(map(len, codes)), merges)

    def look_up(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and costs; -1 and infinity for what is no piece."""
        slot = (h >> np.uint64(42)).astype(np.int64)
        at = self.place[slot]
        crowd = np.flatnonzero(self.crowded[slot])
        if len(crowd):
            at[crowd] = np.minimum(np.searchsorted(self.hashes, h[crowd]), len(self.hashes) - 1)
        hit = self.hashes[at] == h
        return np.where(hit, self.ids[at], -1), np.where(hit, self.costs[at], np.inf)

    def stay_apart(self, prefix: np.ndarray, at: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging leaves the pieces ``before`` and ``after`` the places ``at`` apart."""
        key = (before.astype(np.int64) + 1) * (len(self.pieces) + 1) + after + 1
        place = (mix(key.view(np.uint64)) >> np.uint64(46)).astype(np.int64)
        known = self.judged[place]
        new = np.flatnonzero(known >> 1 != key)
        known[new] = 2 * key[new] + self._judge(prefix, at[new], before[new], after[new])
        self.judged[place[new]] = known[new]
        return (known & 1).astype(bool)

    def _judge(self, prefix: np.ndarray, at: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """``stay_apart`` for pairs not judged before.

        Their merges are undone from the last to the first. At no time may the parts that touch
        form a piece that would have been merged earlier than the step just undone.
        """
        m, apart = self.merges, np.ones(len(at), bool)
        open_, limit = np.arange(len(at)), np.full(len(at), np.iinfo(np.int64).max)
        while len(open_):
            both, _ = self.look_up(span_hash(prefix, at - m.size[before], at + m.size[after]))
            joined = (both >= 0) & (m.time[both] < limit)
            apart[open_[joined]] = False
            t, u = m.time[before], m.time[after]
            go = np.flatnonzero(~joined & (np.maximum(t, u) > 0))
            open_, at, before, after, t, u = (x[go] for x in (open_, at, before, after, t, u))
            # Of equal pairs the left one is merged first.
            first = t > u
            limit = np.where(first, t, u + 1)
            before, after = np.where(first, m.right[before], before), np.where(first, after, m.left[after])
        return apart


def _pairs(codes: np.ndarray) -> np.ndarray:
    return codes[:-1].astype(np.uint64) << np.uint64(32) | codes[1:].astype(np.uint64)


def _bytes_of(code: int) -> bytes:
    return chr(BLANK if code == LITERAL_BLANK else 32 if code == BLANK else code).encode("utf-8", "surrogatepass")


def _merged_step(prefix: np.ndarray, starts: np.ndarray, end: int, voc: Vocabulary, back: np.ndarray, used: np.ndarray) -> None:
    """Set the size and id of the only piece that merging can leave last in the first ``end`` characters of each part."""
    left = np.arange(len(starts))
    for size in range(min(voc.longest, end), 0, -1):
        at = starts[left] + end - size
        ids, _ = voc.look_up(span_hash(prefix, at, at + size))
        fits = (ids >= 0) | (size == 1)
        if size < end:
            some = np.flatnonzero(fits)
            fits[some] = voc.stay_apart(prefix, at[some], used[end - size][left[some]], ids[some])
        back[end][left[fits]], used[end][left[fits]] = size, ids[fits]
        left = left[~fits]
        if not len(left):
            break


def _search_equal(codes: np.ndarray, prefix: np.ndarray, starts: np.ndarray, n: int,
                  voc: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best ids of many parts of ``n`` characters each: all ids in a row, and their number per part."""
    m = len(starts)
    best, back, used = np.full((n + 1, m), np.inf), np.zeros((n + 1, m), np.int32), np.full((n + 1, m), -1, np.int32)
    best[0] = 0
    for end in range(1, n + 1):
        if voc.merges:
            _merged_step(prefix, starts, end, voc, back, used)
            continue
        for size in range(1, min(voc.longest, end) + 1):
            ids, costs = voc.look_up(span_hash(prefix, starts + end - size, starts + end))
            if size == 1:
                costs = np.where(ids < 0, BYTE_COST, costs)
            total = best[end - size] + costs
            better = total < best[end]
            best[end][better], back[end][better], used[end][better] = total[better], size, ids[better]
    # Walk all parts back together; a step holds up to four ids, for the bytes of a strange character.
    at, part, steps = np.full(m, n), np.arange(m), []
    while at.any():
        ids = np.full((m, 4), -1, np.int32)
        ids[:, 0] = np.where(at > 0, used[at, part], -1)
        for j in np.flatnonzero((at > 0) & (ids[:, 0] < 0)):
            own = voc.byte_ids[list(_bytes_of(int(codes[starts[j] + at[j] - 1])))]
            ids[j, :len(own)] = own
        steps.append(ids)
        at = at - back[at, part]
    table = np.concatenate(steps[::-1], axis=1)
    return table[table >= 0], (table >= 0).sum(1)


def search_stream(codes: np.ndarray, voc: Vocabulary) -> np.ndarray:
    """Best ids of one part of any length, with a window as long as the longest piece."""
    prefix, out = prefix_hash(codes), []
    # boundary -> (cost, previous boundary or -1, id); only boundaries that a surviving path uses are kept
    nodes: dict[int, tuple[float, int, int]] = {0: (0.0, -1, -1)}
    done = 0

    def commit(upto: int) -> None:
        ids, at = [], upto
        while at != done:
            _, before, i = nodes[at]
            ids.append([i] if i >= 0 else voc.byte_ids[list(_bytes_of(int(codes[at - 1])))])
            at = before
        out.extend(ids[::-1])

    for end in range(1, len(codes) + 1):
        starts = np.arange(max(done, end - voc.longest), end)
        ids, costs = voc.look_up(span_hash(prefix, starts, np.full(len(starts), end)))
        if ids[-1] < 0:
            costs[-1] = BYTE_COST
        if voc.merges:
            some = np.flatnonzero(np.isfinite(costs) & (starts > 0))
            apart = voc.stay_apart(prefix, starts[some], np.array([nodes[s][2] for s in starts[some].tolist()], np.int64), ids[some])
            costs[some[~apart]] = np.inf
        total = np.array([nodes[s][0] if s in nodes else np.inf for s in starts.tolist()]) + costs
        j = int(total.argmin())
        nodes[end] = (float(total[j]), int(starts[j]), int(ids[j]))
        if end % voc.longest == 0 or end == len(codes):
            # Follow all paths that can still be extended back to where they meet.
            alive = {end} if end == len(codes) else set(range(max(done, end - voc.longest + 1), end + 1))
            used = set(alive)
            while len(alive) > 1:
                last = max(alive)
                alive.remove(last)
                alive.add(nodes[last][1] if last != done else done)
                used |= alive
            meet = alive.pop()
            if meet > done:
                commit(meet)
                done = meet
            base = nodes[done][0]
            nodes = {k: (c - base, b, i) for k, (c, b, i) in nodes.items() if k in used and k >= done}
    return np.concatenate(out).astype(np.int32) if out else np.zeros(0, np.int32)


def _codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    literal = codes == BLANK
    codes[codes == 32] = BLANK
    codes[literal] = LITERAL_BLANK
    return codes


def _cuts(codes: np.ndarray, voc: Vocabulary) -> np.ndarray:
    """Whether no piece spans each character and the one before it."""
    pairs = _pairs(codes)
    return voc.pairs[np.minimum(np.searchsorted(voc.pairs, pairs), len(voc.pairs) - 1)] != pairs


def windows(text: str, voc: Vocabulary, size: int, step: int = 4096) -> Iterator[str]:
    """Parts of a text that no piece spans, of about ``size`` characters; longer only where there is no such place."""
    begin = 0
    while len(text) - begin > size:
        end = begin + size
        while end < len(text):
            low = max(begin, end - step)
            places = np.flatnonzero(_cuts(_codes(text[low:end + 1]), voc))
            if len(places):
                end = low + int(places[-1]) + 1
                break
            end += step
        yield text[begin:end]
        begin = end
    if begin < len(text):
        yield text[begin:]


def encode_texts(texts: list[str | None], voc: Vocabulary, window: int = MAX_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids begin."""
    ids, count = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
    parts, owners, held = [], [], 0

    def flush() -> None:
        new, ends = _encode_parts(parts, voc)
        ids.append(new.astype(np.int32))
        np.add.at(count, owners, np.diff(ends))

    for i, text in enumerate(texts):
        # Every text gets a leading blank, as the vocabulary expects of a first word.
        for part in windows(" " + text, voc, window) if text else ():
            if held and held + len(part) > window:
                flush()
                parts, owners, held = [], [], 0
            parts.append(part)
            owners.append(i)
            held += len(part)
    if parts:
        flush()
    return np.concatenate(ids), np.concatenate([[0], np.cumsum(count)])


def _encode_parts(parts: list[str], voc: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of parts, none of them empty, and where each part's ids begin."""
    codes = _codes("".join(parts))
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    cut = np.ones(len(codes), bool)
    cut[1:] = _cuts(codes, voc)
    cut[first[:-1]] = True
    start = np.flatnonzero(cut)
    size = np.diff(np.append(start, len(codes)))
    prefix = prefix_hash(codes)
    _, some, part = np.unique(span_hash(prefix, start, start + size), return_index=True, return_inverse=True)
    length, begin, flat, total = np.zeros(len(some), np.int64), np.zeros(len(some), np.int64), [], 0
    for n in np.unique(size[some]):
        same = np.flatnonzero(size[some] == n)
        if n <= MATRIX:
            ids, count = _search_equal(codes, prefix, start[some[same]], int(n), voc)
        else:
            each = [search_stream(codes[start[i]:start[i] + n], voc) for i in some[same]]
            ids, count = np.concatenate(each), np.array([len(x) for x in each])
        length[same], begin[same] = count, total + np.cumsum(count) - count
        flat.append(ids)
        total += len(ids)
    count = length[part]
    ends = np.cumsum(count)
    take = np.arange(ends[-1]) - np.repeat(ends - count, count) + np.repeat(begin[part], count)
    text_ends = np.concatenate([[0], ends])[np.searchsorted(start, first)]
    return np.concatenate(flat)[take], text_ends


def decode_ids(ids: np.ndarray, pieces: list[bytes]) -> str:
    """The exact text of ``encode_texts``; ``pieces`` comes from ``piece_bytes``."""
    return b"".join([pieces[i] for i in ids])[1:].decode("utf-8", "surrogatepass")


def piece_bytes(voc: Vocabulary) -> list[bytes]:
    out = [p.replace(chr(BLANK), " ").encode() for p in voc.pieces]
    for b, i in enumerate(voc.byte_ids):
        out[i] = bytes([b])
    return out


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for the ``text`` of every row."""
    voc = Vocabulary.load(model_file)
    small_batches(docs.sparkSession, 1000)

    def run(batches):
        for batch in batches:
            # Each batch of ids stands for some million characters or one longer text.
            size = np.cumsum([len(t or "") for t in batch.column(1).to_pylist()]) // MAX_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                ids, ends = encode_texts(part.column(1).to_pylist(), voc)
                yield pa.record_batch({"doc_id": part.column(0), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they stand for."""
    pieces = piece_bytes(Vocabulary.load(model_file))

    def run(batches):
        for batch in batches:
            texts = [decode_ids(x, pieces) for x in (s.values.to_numpy() for s in batch.column(1))]
            yield pa.record_batch({"doc_id": batch.column(0), "ids": batch.column(1), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
