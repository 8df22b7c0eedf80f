"""An adaptive context-mixing range coder for one block of token ids.

An id's probability mixes three predictions: the frequencies of all ids (order 0), the id that
usually follows the previous one (order 1), and the id that usually follows the previous two (order
2). The weights are learned per mixing context from each predictor's hit rate.

Arithmetic coding is serial, so a block is split into contiguous lanes that each have their own
coder and share the model. All lanes advance by one id per step, so each step is vectorized. The
model uses exact integer arithmetic and resets per block, so blocks decode independently on any
machine.
"""

import struct

import numpy as np

MAX_ID = (1 << 20) - 1

# Header fields: id count, distinct id count and lane count.
_HEADER = "<III"
_IDS_PER_LANE = 512
_MAX_LANES = 4096
# A coder has 62 bits of state and emits the top 32 once its range fits in the remaining 30.
_WORD_BITS, _KEPT_BITS = 32, 30
_WORD_MASK = (1 << _WORD_BITS) - 1
_KEPT_MASK = (1 << _KEPT_BITS) - 1
_WEIGHT_BITS = 8
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_PAIR_MASK = (1 << 18) - 1
_PAIR_MULTIPLIER = 40_503
_MAX_STEPS_PER_REFRESH = 64


def encode(ids: np.ndarray) -> bytes:
    """Compress token ids in the range 0 to `MAX_ID`.

    The output is the header, the distinct ids, each lane's word count, and the encoded words, all
    as little-endian 32-bit integers.
    """
    if not len(ids):
        return struct.pack(_HEADER, 0, 0, 0)
    if ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"ids must lie between 0 and {MAX_ID}")
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used)
    n_lanes = min(len(ids) // _IDS_PER_LANE + 1, _MAX_LANES)
    symbols = np.pad(
        (is_used.cumsum(dtype=np.int32) - 1).take(ids), (0, -len(ids) % n_lanes)
    )
    steps = np.ascontiguousarray(symbols.reshape(n_lanes, -1).T)

    model = _MixtureModel(len(alphabet), n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, 1 << _WORD_BITS + _KEPT_BITS)
    words = np.zeros((len(steps) + 1, n_lanes), np.int64)
    cursor = np.arange(n_lanes)
    for symbol in steps:
        start, size = model.interval(symbol)
        scale = width >> model.total_bits
        low += scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width <= _KEPT_MASK)
        positions = cursor[renorm_lanes]
        state = low[renorm_lanes]
        words.ravel()[positions], cursor[renorm_lanes] = (
            state >> _KEPT_BITS,
            positions + n_lanes,
        )
        low[renorm_lanes] = (state & _KEPT_MASK) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(symbol)
    words.put(cursor, low + _KEPT_MASK >> _KEPT_BITS)
    lengths = cursor // n_lanes + 1
    words = words[: lengths.max()]
    while (carries := words[1:] > _WORD_MASK).any():
        words &= _WORD_MASK
        words[:-1] += carries

    stream = words.T[np.arange(len(words)) < lengths[:, None]]
    payload = np.concatenate([alphabet, lengths, stream]).astype("<u4")
    return struct.pack(_HEADER, len(ids), len(alphabet), n_lanes) + payload.tobytes()


def decode(block: bytes) -> np.ndarray:
    """Decompress a block written by `encode` into little-endian unsigned 32-bit token ids."""
    n_ids, n_symbols, n_lanes = struct.unpack_from(_HEADER, block)
    payload = np.frombuffer(block, "<u4", offset=struct.calcsize(_HEADER))
    alphabet, lengths, stream = np.split(payload, [n_symbols, n_symbols + n_lanes])
    if not n_ids:
        return alphabet
    words = np.zeros((lengths.max() + 2, n_lanes), np.int64)
    words[1:].T[np.arange(len(words) - 1) < lengths[:, None]] = stream
    # The state is two bits short of two words, so each refill spans two stored words.
    refills = (
        words[:-1] << _KEPT_BITS | words[1:] >> _WORD_BITS - _KEPT_BITS
    ) & _WORD_MASK

    model = _MixtureModel(n_symbols, n_lanes)
    code = refills[0] << _WORD_BITS | refills[1]
    width = np.full(n_lanes, 1 << _WORD_BITS + _KEPT_BITS)
    steps = np.empty((-(-n_ids // n_lanes), n_lanes), "<u4")
    cursor = np.arange(n_lanes) + 2 * n_lanes
    for ids in steps:
        scale = width >> model.total_bits
        symbol = model.symbol_at((code // scale).astype(np.int32))
        start, size = model.interval(symbol)
        code -= scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width <= _KEPT_MASK)
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | refills.take(
            cursor[renorm_lanes]
        )
        cursor[renorm_lanes] += n_lanes
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(symbol)
        ids[:] = alphabet.take(symbol)
    return steps.T.ravel()[:n_ids]


class _NextSymbolPredictor:
    """Tracks a predicted next symbol and a confidence counter for each context."""

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int32)

    def look_up(self, context: np.ndarray) -> None:
        self._context, entry = context, self._table[context]
        self.guess, self.trust = entry >> _CONFIDENCE_BITS, entry & _MAX_CONFIDENCE

    def learn(self, symbol: np.ndarray) -> np.ndarray:
        """Update confidence, replace predictions where it goes negative, and return 1 per hit."""
        hits = (symbol == self.guess).astype(np.int32)
        confidence = np.minimum(self.trust + hits * 3 - 1, _MAX_CONFIDENCE)
        # The mask is all ones where confidence is negative, allowing a branchless select.
        replace_mask = confidence >> 31
        prediction = self.guess ^ (self.guess ^ symbol) & replace_mask
        # When several lanes share a context, the last lane's entry overwrites the others.
        self._table[self._context] = (
            prediction << _CONFIDENCE_BITS | confidence - replace_mask
        )
        return hits


class _MixtureModel:
    """Each lane's next-symbol distribution, as integer frequencies that sum to 2 ** total_bits."""

    def __init__(self, n_symbols: int, n_lanes: int):
        self._share_bits = max((n_symbols - 1).bit_length() + 2, 16)
        self.total_bits = self._share_bits + _WEIGHT_BITS
        self._counts = np.ones(n_symbols, np.int64)
        # Outcome counts per mixing context: no hit, order-1 hit only, and order-2 hit.
        self._outcomes = np.tile([8, 1, 1], (2 << 2 * _CONFIDENCE_BITS, 1))
        self._orders = _NextSymbolPredictor(n_symbols), _NextSymbolPredictor(
            _PAIR_MASK + 1
        )
        self._previous = np.zeros(n_lanes, np.int64)
        self._step, self._unseen = 0, []
        self._refresh()
        self._predict(self._previous)

    def interval(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's cumulative frequency interval."""
        index = symbol.astype(np.intp)
        start = self._starts[index] * self._base_weight
        size = self._shares[index] * self._base_weight
        for predictor, bonus in zip(self._orders, self._bonuses):
            start += bonus * (predictor.guess < symbol)
            size += bonus * (predictor.guess == symbol)
        return start, size

    def symbol_at(self, cum_freq: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each cumulative frequency."""
        (order1, order2), (bonus1, bonus2) = self._orders, self._bonuses
        # A prediction's bonus precedes its order-0 interval. Subtract bonuses to recover order 0.
        order1_first = order1.guess <= order2.guess
        start1 = (
            self._starts.take(order1.guess) * self._base_weight + bonus2 * ~order1_first
        )
        start2 = (
            self._starts.take(order2.guess) * self._base_weight + bonus1 * order1_first
        )
        bonus_offset = np.minimum(np.maximum(cum_freq - start1, 0), bonus1)
        bonus_offset += np.minimum(np.maximum(cum_freq - start2, 0), bonus2)
        return self._owners[
            ((cum_freq - bonus_offset) / self._base_weight).astype(np.intp)
        ]

    def learn(self, symbol: np.ndarray) -> None:
        """Update the model with one symbol per lane and predict the next."""
        hits1, hits2 = (predictor.learn(symbol) for predictor in self._orders)
        self._unseen.append(
            (symbol, self._situation * 3 + np.maximum(hits1, hits2 << 1))
        )
        self._step += 1
        if len(self._unseen) >= min(self._step / 3, _MAX_STEPS_PER_REFRESH):
            symbols, outcomes = map(np.concatenate, zip(*self._unseen))
            self._counts += np.bincount(symbols, minlength=self._counts.size)
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 3)
            self._unseen = []
            self._refresh()
        self._predict(symbol)

    def _refresh(self) -> None:
        self._shares = _quantize_counts(self._counts[None], 1 << self._share_bits)[0]
        self._starts = self._shares.cumsum(dtype=np.int32) - self._shares
        self._owners = np.repeat(
            np.arange(len(self._shares), dtype=np.int32), self._shares
        )
        _, order1_weights, order2_weights = _quantize_counts(
            self._outcomes, 1 << _WEIGHT_BITS
        ).T
        self._weights = order1_weights << _WEIGHT_BITS | order2_weights

    def _predict(self, last_symbol: np.ndarray) -> None:
        (order1, order2), last_symbol = self._orders, last_symbol.astype(np.intp)
        order1.look_up(last_symbol)
        order2.look_up(self._previous * _PAIR_MULTIPLIER + last_symbol & _PAIR_MASK)
        self._previous = last_symbol
        confidences = order1.trust << _CONFIDENCE_BITS | order2.trust
        self._situation = confidences << 1 | (order1.guess == order2.guess)
        packed = self._weights.take(self._situation)
        weights = packed >> _WEIGHT_BITS, packed & (1 << _WEIGHT_BITS) - 1
        self._base_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._bonuses = [weight << self._share_bits for weight in weights]


def _quantize_counts(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale each row of counts to positive integers that sum to exactly `total`."""
    scaled = counts * (total - counts.shape[1]) // counts.sum(axis=1, keepdims=True) + 1
    scaled[np.arange(len(counts)), counts.argmax(axis=1)] += total - scaled.sum(axis=1)
    return scaled.astype(np.int32)
