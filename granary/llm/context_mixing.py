"""A compressor's view of text: bit predictors mixed online.

A text is a row of symbols, each spelt as the few yes-or-no decisions of a Huffman code.
For each decision several predictors look up how it went before in their own hashed
context. Their log odds are added with weights that a gate picks by how much each
predictor has seen; the sum is refined by a table of how such predictions turned out.
Weights and table learn while symbols go by.

There are two such rows. In running text the symbols are the most frequent words and one
for all others, and predictors know the words before. A word of the others is then spelt
byte by byte, with a closing mark; there predictors know the last two, three and four
bytes of the word, and all of them. A text's probability is the product over all decisions.
"""

from __future__ import annotations

import heapq

import numpy as np

from granary.llm import text_arrays

#: Bytes that each predictor of spelling sees; the last one sees the whole word so far.
ORDERS = (2, 3, 4, 0)
#: Earlier words that the predictors of running text see at most.
WORDS_BEFORE = 2
SLOT_BITS = 21
#: Bytes no word holds: the end of a text and of a word.
END, GAP = 10, 32
#: Decisions between two updates of weights and refinement.
STEP = 1 << 17
_RATE = 1.0
_LEVELS = 24


class Code:
    """A Huffman code for symbols: the decisions that spell each of them."""

    def __init__(self, counts: np.ndarray):
        heap = [(int(n) + 1, s, s) for s, n in enumerate(counts)]
        heapq.heapify(heap)
        parent: dict[int, tuple[int, int]] = {}
        for node in range(256, 511):
            a, b = heapq.heappop(heap), heapq.heappop(heap)
            parent[a[2]], parent[b[2]] = (node, 0), (node, 1)
            heapq.heappush(heap, (a[0] + b[0], node, node))
        nodes, bits, self.length = [], [], np.zeros(256, np.int64)
        for symbol in range(256):
            at, path = symbol, []
            while at in parent:
                at, bit = parent[at]
                path.append((at - 256, bit))
            self.length[symbol] = len(path)
            nodes += [n for n, _ in reversed(path)]
            bits += [b for _, b in reversed(path)]
        self.nodes, self.bits = np.array(nodes, np.uint32), np.array(bits, np.uint8)
        self.start = np.cumsum(self.length) - self.length

    def spell(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each decision: its symbol's position, its place in the code and its outcome."""
        n = self.length[text]
        where = np.repeat(np.arange(len(text), dtype=np.int32), n)
        at = np.arange(len(where)) - np.repeat(np.cumsum(n) - n - self.start[text], n)
        return where, self.nodes[at], self.bits[at]


def letter_contexts(text: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> list[np.ndarray]:
    """A hash of the bytes before each byte of a word, for every order. All but the
    shortest context also know the ``kind`` of text that the word is from."""
    begin = np.repeat(offsets[:-1], np.diff(offsets))
    at = np.arange(len(text))
    seen, out = np.zeros(len(text), np.uint64), []
    for k in range(1, max(ORDERS) + 1):
        earlier = np.full(len(text), END, np.uint8)
        earlier[k:] = text[:-k]
        earlier[at - begin < k] = END
        seen = seen << np.uint64(8) | earlier
        if k in ORDERS:
            out.append(text_arrays.mix(seen + np.uint64(k << 56)))
    out.append(text_arrays.span_hashes(text, begin, at))
    kinds = np.repeat(kind, np.diff(offsets)).astype(np.uint64)
    return [((x + kinds * np.uint64(k > 0)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32) for k, x in enumerate(out)]


def word_contexts(words: np.ndarray, text: np.ndarray, kind: np.ndarray) -> list[np.ndarray]:
    """A hash of the words before each word of running text: of none, one, and so on up
    to ``WORDS_BEFORE``. ``text`` is the text that a word is from, ``kind`` that text's kind."""
    seen = kind.astype(np.uint64)
    out = [text_arrays.mix(seen)]
    for k in range(1, WORDS_BEFORE + 1):
        earlier = np.zeros(len(words), np.uint64)
        earlier[k:] = np.where(text[k:] == text[:-k], words[:-k], np.uint64(0))
        seen = text_arrays.mix(seen * np.uint64(0x9E3779B97F4A7C55) + earlier)
        out.append(seen)
    return [(x >> np.uint64(32)).astype(np.uint32) for x in out]


def _slots(context: np.ndarray, where: np.ndarray, node: np.ndarray) -> np.ndarray:
    return ((context[where] + node * np.uint32(0x9E3779B1)) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - SLOT_BITS)


def learn(counts: np.ndarray, symbols: np.ndarray, hashes: list[np.ndarray], times: np.ndarray, code: Code) -> None:
    """Add how the decisions of these symbols went to ``counts`` (predictor, slot,
    outcome), each symbol as many ``times`` as it was read."""
    where, node, bit = code.spell(symbols)
    weight = times.astype(np.float64)[where]
    for k, context in enumerate(hashes):
        slots = _slots(context, where, node).astype(np.int64)
        counts[k] += np.bincount(slots * 2 + bit, weight, 2 << SLOT_BITS).reshape(-1, 2)


def packed(counts: np.ndarray) -> np.ndarray:
    """Both counts of a slot in 32 bits, scaled down where they are larger; a count above 0 stays so."""
    over = np.maximum(counts.max(axis=-1, keepdims=True) / 65535, 1)
    small = np.minimum(np.ceil(counts / over), 65535).astype(np.uint32)
    return small[..., 0] | small[..., 1] << np.uint32(16)


_LOG = np.log(np.arange(65536) + 0.4).astype(np.float32)
_SEEN = np.digitize(np.arange(65536), [1, 3, 20]).astype(np.uint8)


class Mixer:
    """Scores symbols in a given order and learns from those read in training."""

    def __init__(self, table: np.ndarray, code: Code):
        self.table, self.code = table, code
        n = len(table)
        gates = 4 ** (n - 1)
        seen = np.array([[gate >> 2 * k & 3 for k in range(n - 1)] for gate in range(gates)])
        start = np.concatenate([np.full((gates, 1), 3), seen], axis=1) * np.arange(1, n + 1)
        self.weights = (start / start.sum(axis=1, keepdims=True)).astype(np.float32)
        self.outcomes = np.empty((256 * _LEVELS, 2))
        middle = 1 / (1 + np.exp(-(np.arange(_LEVELS) - _LEVELS / 2 + 0.5) / 1.5))
        self.outcomes[:, 1] = np.tile(middle, 256) * 30
        self.outcomes[:, 0] = np.tile(1 - middle, 256) * 30

    def bits(self, symbols: np.ndarray, hashes: list[np.ndarray], times: np.ndarray) -> np.ndarray:
        """Bits that each symbol takes. ``times`` says how often it was counted in
        training; the mixer learns from those above 0."""
        where, node, bit = self.code.spell(symbols)
        times = times.astype(np.float32)
        cost = np.empty(len(where), np.float32)
        for a in range(0, len(where), STEP):
            part = slice(a, a + STEP)
            cost[part] = self._step(hashes, where[part], node[part], bit[part], times[where[part]])
        return np.bincount(where, cost, len(symbols))

    def _mix(self, pairs: list[np.ndarray], node: np.ndarray):
        """Each predictor's log odds, the gate, the mixed log odds and their place in the refinement."""
        odds, gate = [], np.zeros(len(node), np.uint16)
        for k, pair in enumerate(pairs):
            no, yes = pair & np.uint32(0xFFFF), pair >> np.uint32(16)
            odds.append(_LOG[yes] - _LOG[no])
            if k:
                gate |= _SEEN[np.minimum(no + yes, 65535)].astype(np.uint16) << np.uint16(2 * k - 2)
        x = odds[0] * self.weights[gate, 0]
        for k in range(1, len(odds)):
            x += odds[k] * self.weights[gate, k]
        np.clip(x, -15, 15, out=x)
        level = node.astype(np.int64) * _LEVELS + np.clip(x * 1.5 + _LEVELS / 2, 0, _LEVELS - 1).astype(np.int64)
        return odds, gate, 1 / (1 + np.exp(-x)), level

    def _step(self, hashes, where, node, bit, times) -> np.ndarray:
        pairs = [self.table[k][_slots(context, where, node)] for k, context in enumerate(hashes)]
        _, _, p, level = self._mix(pairs, node)
        refined = (self.outcomes[:, 1] / self.outcomes.sum(axis=1)).astype(np.float32)[level]
        final = np.clip(0.6 * p + 0.4 * refined, 1e-6, 1 - 1e-6)
        own = times > 0
        if own.any():
            # What was read in training is in the counts: one reading is taken out, so that
            # weights and refinement learn how predictions of new text turn out.
            mine = own.astype(np.uint32) << (bit.astype(np.uint32) << np.uint32(4))
            odds, gate, p, level = self._mix([pair - mine for pair in pairs], node)
            error, sure = times * (bit - p), times * p * (1 - p)
            for k, x in enumerate(odds):
                pull = np.bincount(gate, error * x, len(self.weights))
                self.weights[:, k] += _RATE / len(odds) * pull / (np.bincount(gate, sure * x * x, len(self.weights)) + 20)
            self.outcomes += np.bincount(level * 2 + bit, times, len(self.outcomes) * 2).reshape(-1, 2)
        return -np.log2(np.where(bit == 1, final, 1 - final))
