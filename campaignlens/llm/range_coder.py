"""Adaptive context-mixing range coder for token ids.

Ids are coded in blocks that are reset independently, so any block can be read alone, and
many blocks are coded side by side, one array element (lane) each.

Two predictions of the next id come from what last followed the last id, and the last two ids,
earlier in the block. Each has a confidence, how often in a row it was right, and tallies say how
often a prediction of that confidence was right. A mixture with adaptive weights turns both into
the probability of either predicted id; the rest of the probability goes to the order-0 frequency
classes, and an id that neither predicts is coded by its class and its place within the class.
Coder and decoder run the same model on the ids seen so far; tallies, weights and frequencies take
in new ids after 1, 2, 4, 8, 16 and 32 windows of ``WINDOW`` ids, the predictions after each id.

A coded block is a row of little-endian 16-bit words: the number of range-coded words, these
words, and the places as plain bits.

Streams and predictions are laid out with the lanes side by side: lanes advance at about the same
pace and often share a context, so that one step touches few stretches of memory.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 4096
MAX_ID = (1 << 18) - 1
SLOT_BITS = 10  # remembered contexts per block and order, as a power of two
TRUST_BITS = 2
TRUST = 1 << TRUST_BITS  # levels of confidence
WINDOW = 64
LEARNT = BLOCK_IDS // 2  # ids after which tallies, weights and class frequencies stay
FULL = 1 << 16  # sum of the frequencies of one choice
CLASS_FULL = 1 << 10  # sum of the frequencies of the order-0 classes
WORD = (1 << 16) - 1


def _classes() -> tuple[np.ndarray, np.ndarray]:
    """First id, and number of bits within the class, of each order-0 class.

    Ids below 4 are classes of their own; from there each power of two has four classes,
    since a vocabulary is ordered by frequency and small ids are more common.
    """
    first, bits = [0, 1, 2, 3], [0, 0, 0, 0]
    for width in range(16):
        first += [(4 + quarter) << width for quarter in range(4)]
        bits += [width] * 4
    return np.array(first, np.int64), np.array(bits, np.int64)


CLASS_FIRST, CLASS_BITS = _classes()
CLASS_MASK = (1 << CLASS_BITS) - 1
CLASSES = len(CLASS_FIRST)
CLASS_OF = np.repeat(np.arange(CLASSES, dtype=np.uint8), 1 << CLASS_BITS)


class _Model:
    """Predictions and their weights for ``lanes`` blocks side by side.

    Arrays with an axis of two hold the first-order, then the second-order prediction.
    Frequencies are whole numbers kept as floats.
    """

    def __init__(self, lanes: int):
        self.lanes, self.lane = lanes, np.arange(lanes)
        self.pair = np.arange(2 * lanes).reshape(2, lanes)
        self.states = self.pair << TRUST_BITS
        self.seen = np.zeros(2 * lanes << SLOT_BITS, np.int32)  # id * TRUST + confidence
        right = np.linspace(0.02, 0.6, TRUST)[:, None]  # first guess for each confidence
        self.tally = np.tile(np.stack([1 - right, right], axis=1) * 4, (2, 1, 1, lanes))  # order, confidence, right
        self.credit = np.repeat([[6.0], [5.0], [5.0]], lanes, axis=1)  # order 0, 1, 2
        self.counts = np.ones((lanes, CLASSES))
        self.windows = 0
        self.past: list[np.ndarray] = []  # confidences, hits and lane of each id
        self.kinds: list[np.ndarray] = []
        self._set_odds()

    def _set_odds(self) -> None:
        self.chance = self.tally[:, :, 1] / (self.tally[:, :, 0] + self.tally[:, :, 1])
        self.weight = self.credit / (self.credit[0] + self.credit[1] + self.credit[2])
        odds = self.weight[1:, None] * self.chance * (FULL - 2 * CLASS_FULL)
        self.odds = np.floor(odds.transpose(0, 2, 1)).ravel() + 1
        share = self.counts.cumsum(axis=1)
        share *= (CLASS_FULL - CLASSES) / share[:, -1:]
        bounds = np.zeros((self.lanes, CLASSES + 1))
        bounds[:, 1:] = np.floor(share) + np.arange(1, CLASSES + 1)
        bounds[:, -1] = CLASS_FULL
        self.bounds = bounds.ravel()

    def class_table(self) -> np.ndarray:
        """The class at each of the ``CLASS_FULL`` frequencies of every lane."""
        sizes = np.diff(self.bounds.reshape(self.lanes, -1), axis=1).astype(np.int64)
        return np.repeat(np.tile(np.arange(CLASSES, dtype=np.uint8), self.lanes), sizes.ravel())

    def slots(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Where the predictions stand that follow the ids ``last``, and ``before`` and ``last``."""
        hashes = np.empty((*last.shape[:-1], 2, self.lanes), np.uint32)
        one = np.multiply(last.view(np.uint32), np.uint32(2654435761), out=hashes[..., 0, :])
        np.add(one, before.view(np.uint32) * np.uint32(2246822519), out=hashes[..., 1, :])
        hashes >>= np.uint32(32 - SLOT_BITS)
        return hashes * np.uint32(2 * self.lanes) + self.pair

    def follow(self, slot: np.ndarray, entry: np.ndarray, guess: np.ndarray, ids: np.ndarray) -> None:
        """Remember that ``ids`` came where ``entry`` stood."""
        right = np.minimum(entry + 1, entry | TRUST - 1)
        self.seen[slot] = np.where(guess == ids, right, (ids << TRUST_BITS) + 1)

    def learn(self, entries: np.ndarray, ids: np.ndarray) -> bool:
        """Note a window of ids; at times take all noted ones into tallies, weights and class frequencies."""
        state = (entries & TRUST - 1) * 2 + (entries >> TRUST_BITS == ids[:, None])
        self.past.append(((state[:, 0] * (2 * TRUST) + state[:, 1]) * self.lanes + self.lane).ravel())
        self.kinds.append((CLASS_OF[ids] + self.lane * CLASSES).ravel())
        self.windows += 1
        if self.windows & self.windows - 1:
            return False
        seen = np.bincount(np.concatenate(self.past), minlength=(2 * TRUST) ** 2 * self.lanes)
        seen = seen.reshape(TRUST, 2, TRUST, 2, self.lanes)
        kinds = np.bincount(np.concatenate(self.kinds), minlength=self.counts.size)
        self.past, self.kinds = [], []
        likely = np.stack([1 - self.chance, self.chance], axis=2) * self.weight[1:, None, None]
        one, two = likely[0][:, :, None, None], likely[1]
        plain = np.array([[1, 1 / 64], [1 / 64, 1 / 64]])[:, None, :, None] * self.weight[0]
        share = seen * 256 / (plain + one + two)
        for order, part in enumerate((plain, one, two)):
            # Whole numbers add up to the same sum in any order, hence on any machine.
            self.credit[order] += np.floor(share * part).sum(axis=(0, 1, 2, 3)) / 256
        self.tally[0] += seen.sum(axis=(2, 3))
        self.tally[1] += seen.sum(axis=(0, 1))
        self.counts += 24 * kinds.reshape(self.counts.shape)
        self._set_odds()
        return True


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of 1 to ``BLOCK_IDS`` ids, from 0 to ``MAX_ID``, on its own."""
    if not blocks:
        return []
    lanes, lengths = len(blocks), np.array([len(block) for block in blocks])
    steps = int(lengths.max())
    rows = np.zeros((lanes, steps + 2), np.int32)  # two ids 0 stand before each block
    for lane, block in enumerate(blocks):
        if block.min() < 0 or block.max() > MAX_ID:
            raise ValueError(f"ids must be from 0 to {MAX_ID}")
        rows[lane, 2 : len(block) + 2] = block
    ids = np.ascontiguousarray(rows.T)
    model, stops = _Model(lanes), set(lengths.tolist())
    low, span = np.zeros(lanes, np.int64), np.full(lanes, (1 << 48) - 1)
    # An id emits at most one word of either kind; the range coder ends with three more.
    words, used = np.zeros((steps + 4) * lanes, np.int32), model.lane.copy()
    places, bit = np.zeros((steps + 4) * lanes, np.uint32), np.zeros(lanes, np.int64)
    last = np.zeros((3, lanes), np.int64)  # used, low and bit at the end of each block
    for begin in range(0, steps, WINDOW):
        end = min(begin + WINDOW, steps)
        own = ids[begin + 2 : end + 2]
        slots = model.slots(ids[begin + 1 : end + 1], ids[begin:end])
        entries = np.empty(slots.shape, np.int32)
        for slot, entry, now in zip(slots, entries, own):
            entry[:] = model.seen[slot]
            model.follow(slot, entry, entry >> TRUST_BITS, now)
        kind, guess = CLASS_OF[own], entries >> TRUST_BITS
        one, two = model.odds[(entries & TRUST - 1) + model.states].transpose(1, 0, 2)
        both = one + two
        two = np.where(guess[:, 0] == guess[:, 1], both, two)
        is_two = guess[:, 1] == own
        other = ~(is_two | (guess[:, 0] == own))
        rest, at = (FULL - both) / CLASS_FULL, kind + model.lane * (CLASSES + 1)
        start = np.where(other, both + np.floor(rest * model.bounds[at]), np.where(is_two, 0, two))
        until = np.where(other, both + np.floor(rest * model.bounds[at + 1]), np.where(is_two, two, both))
        bits = CLASS_BITS[kind] * other
        ends = bit + bits.cumsum(axis=0)
        since = ends - bits
        place = (own - CLASS_FIRST[kind]) * other << (since & 15)
        np.add.at(places, ((since >> 4) * lanes + model.lane).ravel(), place.astype(np.uint32).ravel())
        bit = ends[-1]
        for step, first, size in zip(range(end - begin), start.astype(np.int64), (until - start).astype(np.int64)):
            unit = span >> 16
            low += unit * first
            span = unit * size
            settled = span < 1 << 32
            words[used] = low >> 32  # overwritten by the next word unless settled; a 17th bit is carried below
            used += settled * lanes
            shift = settled * 16
            low = np.where(settled, low & (1 << 32) - 1, low) << shift
            span <<= shift
            if begin + step + 1 in stops:
                ended = lengths == begin + step + 1
                last[:, ended] = used[ended], low[ended], ends[step, ended]
        if end <= LEARNT:
            model.learn(entries, own)
    used, low, bit = last[0] // lanes, last[1], last[2]
    words = np.ascontiguousarray(words.reshape(-1, lanes)[: used.max() + 3].T)
    for lane, count in enumerate(used):
        words[lane, count:] = 0
        words[lane, count : count + 3] = low[lane] >> 32, low[lane] >> 16 & WORD, low[lane] & WORD
    while (carry := words >> 16).any():
        words &= WORD
        words[:, :-1] += carry[:, 1:]
    pairs = np.ascontiguousarray(places.reshape(-1, lanes)[: bit.max() // 16 + 1].T)
    plain = pairs & WORD
    plain[:, 1:] |= pairs[:, :-1] >> 16
    return [
        np.concatenate([[count + 3], row[: count + 3], rest[: (size + 15) // 16]]).astype("<u2").tobytes()
        for count, row, size, rest in zip(used, words, bit, plain)
    ]


def decode_blocks(coded: list[bytes], lengths: list[int]) -> list[np.ndarray]:
    """The ids of blocks coded by :func:`encode_blocks`, given their lengths."""
    if not coded:
        return []
    lanes, steps = len(coded), max(lengths)
    rows = np.zeros((lanes, max(map(len, coded)) // 2 + 2), np.uint16)
    for lane, block in enumerate(coded):
        rows[lane, : len(block) // 2] = np.frombuffer(block, "<u2")
    words = np.ascontiguousarray(rows.T)
    pairs = words.astype(np.uint32)
    pairs[:-1] |= pairs[1:] << 16
    bit = (words[0].astype(np.int64) + 1) * 16
    code = words[1] * 2.0**32 + words[2] * 2.0**16 + words[3]
    words, pairs = words.ravel(), pairs.ravel()
    model = _Model(lanes)
    span, used = np.full(lanes, 2.0**48 - 1), 4 * lanes + model.lane
    table, in_table, in_bounds = model.class_table(), model.lane * CLASS_FULL, model.lane * (CLASSES + 1)
    ids = np.zeros((steps + 2, lanes), np.int32)  # two ids 0 stand before each block
    # Lanes whose block has ended go on with meaningless ids, which are cut off below.
    for begin in range(0, steps, WINDOW):
        end = min(begin + WINDOW, steps)
        entries = np.empty((end - begin, 2, lanes), np.int32)
        for step in range(begin, end):
            slot = model.slots(ids[step + 1], ids[step])
            entry = entries[step - begin] = model.seen[slot]
            guess = entry >> TRUST_BITS
            one, two = model.odds[(entry & TRUST - 1) + model.states]
            both = one + two
            two = np.where(guess[0] == guess[1], both, two)
            unit = np.floor(span * 2.0**-16)
            at = np.floor(code / unit)
            is_two, other, rest = at < two, at >= both, (FULL - both) * (1 / CLASS_FULL)
            within = ((at - both + (1 - 1 / CLASS_FULL)) / rest).astype(np.int64)
            kind = table.take(within + in_table, mode="clip")
            cell = kind + in_bounds
            start = np.where(other, both + np.floor(rest * model.bounds[cell]), np.where(is_two, 0.0, two))
            until = np.where(other, both + np.floor(rest * model.bounds[cell + 1]), np.where(is_two, two, both))
            code -= unit * start
            span = unit * (until - start)
            settled = span < 2.0**32
            scale = np.where(settled, 2.0**16, 1.0)
            code = code * scale + words.take(used, mode="clip") * settled
            span *= scale
            used += settled * lanes
            place = pairs.take((bit >> 4) * lanes + model.lane, mode="clip") >> (bit & 15) & CLASS_MASK[kind]
            bit += CLASS_BITS[kind] * other
            own = ids[step + 2]
            own[:] = np.where(other, CLASS_FIRST[kind] + place, np.where(is_two, guess[1], guess[0]))
            model.follow(slot, entry, guess, own)
        if end <= LEARNT and model.learn(entries, ids[begin + 2 : end + 2]):
            table = model.class_table()
    rows = np.ascontiguousarray(ids[2:].T)
    return [row[:length] for row, length in zip(rows, lengths)]
