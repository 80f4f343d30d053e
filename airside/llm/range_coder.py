"""Compress token ids with a range coder driven by an adaptive context-mixing model.

- Order 0 is the running frequency of each id.
- Orders 1 and 2 predict the next id by majority vote, given the previous one or two ids.

The mixing weights track each order's hit rate at the current confidence levels. Each block starts
with a fresh model and has its own checksums, so it decodes independently and corruption does not
affect other blocks.

A block's ids are split into contiguous lanes, which share the model but each have their own coder.
All lanes advance in lockstep, so a step is a few vectorised operations on thousands of ids.

Layout, little-endian: the CRC-32 of the remaining bytes; the header (``_HEADER_FORMAT``); a
deflated bitmap of the ids in use; each lane's word count (16 bits); the lanes' words (32 bits).
"""

import struct
import zlib

import numpy as np

# Magic bytes, id count, CRC-32 of the ids as 32-bit words, and bitmap size.
_HEADER_FORMAT = "<4sQII"
_MAGIC = b"CMR1"

MAX_ID = (1 << 20) - 1

# Not a power of two, to avoid CPU cache conflict misses between the ids of one step.
LANE_LENGTH = 400

# The model has mostly converged after the early steps, so it then updates only every few steps.
_EARLY_STEPS = 64
_LATE_STRIDE = 4

_WEIGHT_BITS = 8
_PAIR_BITS = 17
_WORD_BITS = np.uint64(32)
_MIN_RANGE = np.uint64(1 << 32)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress one or more ids from 0 to ``MAX_ID`` into a block."""
    if not len(ids) or ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"A block takes one or more ids from 0 to {MAX_ID}")
    in_use = np.zeros(int(ids.max()) + 1, bool)
    in_use[ids] = True
    id_to_symbol = np.cumsum(in_use, dtype=np.int32) - 1
    n_lanes, n_steps = _lane_shape(len(ids))
    ids_by_lane = np.pad(ids, (0, n_lanes * n_steps - len(ids)), "edge").reshape(
        n_lanes, n_steps
    )

    model = _ContextMixingModel(np.count_nonzero(in_use), n_lanes)
    encoder = _Encoder(n_lanes, n_steps)
    for step_ids in ids_by_lane.T:
        encoder.narrow(*model.observe(id_to_symbol.take(step_ids)), model.total_bits)
    lengths, words = encoder.finish()

    bitmap = zlib.compress(np.packbits(in_use))
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(ids), zlib.crc32(ids.astype("<u4")), len(bitmap)
    )
    body = b"".join([header, bitmap, lengths.astype("<u2"), words.astype("<u4")])
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Return a block's ids as little-endian 32-bit words, or raise :class:`CorruptBlockError`."""
    body = memoryview(block)[4:]
    if body[:4] != _MAGIC or zlib.crc32(body) != int.from_bytes(block[:4], "little"):
        raise CorruptBlockError("The block's bytes do not match their checksum")
    _, n_ids, checksum, bitmap_size = struct.unpack_from(_HEADER_FORMAT, body)
    body = body[struct.calcsize(_HEADER_FORMAT) :]
    bitmap = np.frombuffer(zlib.decompress(body[:bitmap_size]), np.uint8)
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype("<u4")
    n_lanes, n_steps = _lane_shape(n_ids)
    lengths = np.frombuffer(body, "<u2", n_lanes, bitmap_size)
    words = np.frombuffer(body, "<u4", offset=bitmap_size + lengths.nbytes)

    model = _ContextMixingModel(len(alphabet), n_lanes)
    decoder = _Decoder(lengths, words)
    ids_by_step = np.empty((n_steps, n_lanes), "<u4")
    for step_ids in ids_by_step:
        symbols = model.symbols_at(decoder.targets(model.total_bits))
        decoder.narrow(*model.observe(symbols))
        step_ids[:] = alphabet.take(symbols)
    ids = ids_by_step.T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return ids


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // LANE_LENGTH)
    return n_lanes, -(-n_ids // n_lanes)


class _MajorityVotePredictor:
    """Tracks each context's running majority-vote candidate and its vote margin, from 0 to 3."""

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        self._entries = self._table.take(self._contexts)
        self.symbols, self.leads = self._entries >> 2, self._entries & 3

    def count(self, symbols: np.ndarray, is_hit: np.ndarray) -> None:
        entries_on_miss = np.where(self.leads > 0, self._entries - 1, symbols << 2)
        # When lanes share a context, only the last lane's update is applied.
        self._table[self._contexts] = np.where(
            is_hit, self._entries + (self.leads < 3), entries_on_miss
        )


class _ContextMixingModel:
    """The mixture distribution of each lane's next symbol, as integers summing to a power of two."""

    # Confidence states: both predictors' vote margins, and whether their predictions agree.
    _SITUATIONS = 4 * 4 * 2

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._order0_bits = min(
            int(alphabet_size - 1).bit_length() + 4, 30 - _WEIGHT_BITS
        )
        self.total_bits = np.uint64(self._order0_bits + _WEIGHT_BITS)
        self._step = self._learned = 0
        self._counts = np.zeros(alphabet_size, np.int64)
        self._hits = np.zeros(self._SITUATIONS * 4, np.int64)
        self._first = _MajorityVotePredictor(alphabet_size)
        self._second = _MajorityVotePredictor(1 << _PAIR_BITS)
        self._last = np.zeros(n_lanes, np.int32)
        self._learn()
        self._predict(self._last)

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, then update and advance the model."""
        pred1 = self._first.symbols
        pred2 = self._second.symbols
        hit1, hit2 = pred1 == symbols, pred2 == symbols
        starts = self._w0 * self._below.take(symbols)
        starts += self._w1 * (pred1 < symbols) + self._w2 * (pred2 < symbols)
        sizes = (
            self._w0 * self._frequencies.take(symbols)
            + self._w1 * hit1
            + self._w2 * hit2
        )

        if self._step < _EARLY_STEPS or self._step % _LATE_STRIDE == 0:
            self._first.count(symbols, hit1)
            self._second.count(symbols, hit2)
            outcomes = (self._situations << 2) + (2 * hit2.view(np.uint8) + hit1)
            self._hits += np.bincount(outcomes, minlength=len(self._hits))
            np.add.at(self._counts, symbols, 1)
        self._step += 1
        if self._step > 1.5 * self._learned:
            self._learn()
        self._predict(symbols)
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Find the symbols whose intervals contain the targets."""
        pred1 = self._first.symbols
        pred2 = self._second.symbols
        offset1 = (
            targets - self._w0 * self._below.take(pred1) - self._w2 * (pred2 < pred1)
        )
        offset2 = (
            targets - self._w0 * self._below.take(pred2) - self._w1 * (pred1 <= pred2)
        )
        # Subtracting the order-1 and order-2 mass below a target gives its position in order 0.
        context_mass = np.maximum(np.minimum(offset1, self._w1), 0)
        context_mass += np.maximum(np.minimum(offset2, self._w2), 0)
        if self._owners is None:
            self._owners = np.arange(len(self._counts), dtype=np.int32).repeat(
                self._frequencies
            )
        return self._owners.take((targets - context_mass) // self._w0)

    def _predict(self, symbols: np.ndarray) -> None:
        self._first.look_up(symbols)
        self._second.look_up(
            (self._last * 0x1E3779B1 + symbols) & ((1 << _PAIR_BITS) - 1)
        )
        self._last = symbols
        predictions_agree = self._first.symbols == self._second.symbols
        self._situations = (
            (self._second.leads << 3) + (self._first.leads << 1) + predictions_agree
        )
        self._w0, self._w1, self._w2 = self._weights.take(self._situations, axis=1)

    def _learn(self) -> None:
        """Recompute the order-0 frequencies and the mixing weights from the current counts."""
        self._learned = self._step
        remaining_mass = (1 << self._order0_bits) - len(self._counts)
        smoothed = 8 * self._counts + 1
        self._frequencies = (1 + smoothed * remaining_mass // smoothed.sum()).astype(
            np.int32
        )
        self._below = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._owners = None

        neither, only1, only2, both = self._hits.reshape(-1, 4).T
        trials = neither + only1 + only2 + both + 2
        w1 = (only1 << _WEIGHT_BITS) // trials
        w2 = ((only2 + both) << _WEIGHT_BITS) // trials
        w0 = (1 << _WEIGHT_BITS) - w1 - w2
        self._weights = np.array(
            [w0, w1 << self._order0_bits, w2 << self._order0_bits], np.int32
        )


class _Encoder:
    """One 64-bit range encoder per lane, emitting 32 bits whenever its range gets too narrow."""

    def __init__(self, n_lanes: int, n_steps: int):
        self._low = np.zeros(n_lanes, np.uint64)
        self._low_at_shift = np.zeros(n_lanes, np.uint64)
        self._range = np.full(n_lanes, np.iinfo(np.uint64).max)
        self._words = np.zeros((n_lanes, n_steps + 1), np.uint64)
        self._starts = np.arange(n_lanes) * (n_steps + 1)
        self._next = self._starts.copy()

    def narrow(
        self, starts: np.ndarray, sizes: np.ndarray, total_bits: np.uint64
    ) -> None:
        unit = self._range >> total_bits
        self._low += unit * starts
        self._range = unit * sizes
        self._shift(np.flatnonzero(self._range < _MIN_RANGE))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush and return per-lane word counts and all words. Lanes are implicitly zero-padded."""
        self._low += _MIN_RANGE - 1
        self._shift(np.arange(len(self._low)))
        lengths = self._next - self._starts
        words = self._words[np.arange(self._words.shape[1]) < lengths[:, None]]
        carries = np.flatnonzero(words >> _WORD_BITS)
        while len(carries):
            words[carries] -= _MIN_RANGE
            words[carries - 1] += 1
            carries = carries[words[carries - 1] >= _MIN_RANGE] - 1
        return lengths, words

    def _shift(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        write_pos = self._next[lanes]
        # If low overflowed, the word's 33rd bit records a carry into the previous word.
        has_overflowed = low < self._low_at_shift[lanes]
        self._words.put(write_pos, (low >> _WORD_BITS) + _MIN_RANGE * has_overflowed)
        self._next[lanes] = write_pos + 1
        self._low[lanes] = self._low_at_shift[lanes] = low << _WORD_BITS
        self._range[lanes] <<= _WORD_BITS


class _Decoder:
    """Mirrors the encoders' ranges, tracking the offset of each lane's value within its range."""

    def __init__(self, lengths: np.ndarray, words: np.ndarray):
        ends = np.cumsum(lengths, dtype=np.int64)
        self._words = np.insert(words, ends, 0).astype(np.uint64)
        starts = ends - lengths + np.arange(len(lengths))
        self._offset = self._words[starts] << _WORD_BITS | self._words[starts + 1]
        self._next = starts + 2
        self._range = np.full(len(lengths), np.iinfo(np.uint64).max)

    def targets(self, total_bits: np.uint64) -> np.ndarray:
        self._unit = self._range >> total_bits
        return (self._offset // self._unit).astype(np.int32)

    def narrow(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        self._offset -= self._unit * starts
        self._range = self._unit * sizes
        lanes = np.flatnonzero(self._range < _MIN_RANGE)
        read_pos = self._next[lanes]
        self._offset[lanes] = self._offset[lanes] << _WORD_BITS | self._words[read_pos]
        self._next[lanes] = read_pos + 1
        self._range[lanes] <<= _WORD_BITS
