"""A small causal self-attention language model in numpy, reading words as subword ids.

The model predicts the next word of a text.  Each word is a list of subword ids of a public
tokenizer cut to its first merges.  Masked self-attention over the preceding words, whose vectors
are means of learned subword vectors, gives weights to a few experts.  An expert is a
distribution over words: a subword chain that can spell any word, mixed with the expert's own
frequencies of common words.  The probability of a word is the weighted sum over the experts, so
it needs no sum over a vocabulary.  Experts come from clusters of the training texts; the
attention is trained by gradient descent (Adam) on the log probability of the next word.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa

from callscope.llm.hashing import WORD_SIGNS, word_hashes
from callscope.llm.token_blocks import BYTE_SIGNS

EXPERTS = 16
MERGES = 512
CONTEXT, SCORED = 32, 32
EDGE = 256 + MERGES  # stands for a word boundary, after the ids of all subwords
SPACE = "\u0120"              # how byte-level vocabularies write a space
SIGNS = np.array([BYTE_SIGNS.get(b, b) if b != 32 else b for b in range(256)], "<u2")
REMEMBERED = 200_000
LONG_WORD = 32  # subwords from which a word is summed on its own
SAFE_POWER = 40  # up to here exp() and its sums and products stay far from the limits of 32-bit numbers
CHAIN_SHARE = 0.25
TRAIN_BATCH, LEARNING_RATE = 128, 0.01
TOGETHER = 32  # windows worked on at once, so that their numbers stay in the processor's cache


def small_tokenizer(definition: str, merges: int = MERGES) -> str:
    """A byte-level BPE definition cut to its first merges; it takes words as byte signs, white space between them."""
    full = json.loads(definition)
    full["model"]["merges"] = full["model"]["merges"][:merges]
    full["model"]["vocab"] = {k: v for k, v in full["model"]["vocab"].items() if v < 256 + merges}
    full["added_tokens"] = []
    full["pre_tokenizer"] = {"type": "WhitespaceSplit"}
    return json.dumps(full)


class Subwords(dict):
    """Subword ids of words; words that were met before are remembered, up to a bound."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.opens = np.zeros(EDGE, bool)
        self.opens[[i for piece, i in self.tokenizer.get_vocab().items() if piece.startswith(SPACE)]] = True

    def learn(self, words: list[bytes]) -> None:
        signs = SIGNS[np.frombuffer(b" ".join(words), np.uint8)].tobytes().decode("utf-16-le").split(" ")
        texts = [SPACE + f" {SPACE}".join(signs[i:i + 200]) for i in range(0, len(signs), 200)]
        ids = np.concatenate([np.array(e.ids, np.int16) for e in
                              self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        cuts, raw = (np.append(np.flatnonzero(self.opens[ids]), len(ids)) * ids.itemsize).tolist(), ids.tobytes()
        self.update(zip(words, [raw[lo:hi] for lo, hi in zip(cuts, cuts[1:])]))

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of all words in a row, and how many each word has."""
        if len(self) > REMEMBERED:
            self.clear()
        new = [word for word in words if word not in self]
        for i in range(0, len(new), 20_000):  # an encoding takes far more room than its ids
            self.learn(new[i:i + 20_000])
        found = [self[word] for word in words]
        return np.frombuffer(b"".join(found), np.int16), np.fromiter(map(len, found), np.int32, len(found)) // 2


@dataclass
class Words:
    """A block of texts as numbers of its distinct words, each word with its hash and its subwords."""

    hashes: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    word: np.ndarray            # number of each running word
    length: np.ndarray          # words of each text

    @classmethod
    def of(cls, texts: list[bytes], subwords: Subwords) -> Words:
        split = [t.lower().split() for t in texts]
        found = pa.array(list(chain.from_iterable(split)), pa.large_binary()).dictionary_encode()
        word, distinct = found.indices.to_numpy(), found.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(word_hashes(b" ".join(distinct), WORD_SIGNS)[0], *subwords.of(distinct), word,
                   np.array([len(s) for s in split], dtype=np.int32))

    @property
    def n_texts(self) -> int:
        return len(self.length)

    @cached_property
    def text(self) -> np.ndarray:
        """The text each running word stands in."""
        return np.repeat(np.arange(self.n_texts), self.length)

    def running(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Subwords of the running text, the text of each, and where each word starts."""
        n = self.sizes[self.word].astype(np.int64)
        starts = np.cumsum(n) - n
        return self.ids[np.repeat(self.first[self.word] - starts, n) + np.arange(n.sum())], np.repeat(self.text, n), starts

    def subword_counts(self) -> np.ndarray:
        """One row per text."""
        running, of, _ = self.running()
        return np.bincount(of * (EDGE + 1) + running, minlength=self.n_texts * (EDGE + 1)).reshape(-1, EDGE + 1)

    @cached_property
    def first(self) -> np.ndarray:
        """Where the subwords of each distinct word start."""
        return np.cumsum(self.sizes, dtype=np.int64) - self.sizes

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Neighbouring subwords of the distinct words as ``before * (EDGE + 1) + after``, with boundaries, and the word of each."""
        before, number = neighbours(self.ids, self.sizes, EDGE), np.arange(len(self.sizes))
        last = self.ids[self.first + self.sizes - 1].astype(np.int64)
        return (np.concatenate([before * (EDGE + 1) + self.ids, last * (EDGE + 1) + EDGE]),
                np.concatenate([np.repeat(number, self.sizes), number]))

    def weights(self, member: np.ndarray) -> np.ndarray:
        """How often each distinct word stands in each cluster, by the memberships of the texts."""
        result = np.zeros((member.shape[1], len(self.sizes)))
        for e, share in enumerate(member.T):  # most texts belong to one or two clusters
            if share.any():
                part = np.flatnonzero((share > 0)[self.text])
                result[e] = np.bincount(self.word[part], share[self.text[part]], len(self.sizes))
        return result


@dataclass
class AttentionModel:
    seen: np.ndarray            # the subword pairs of the training texts, as ``Words.pairs`` numbers them
    counts: np.ndarray          # how often each of them stands in each expert
    usual: np.ndarray           # what every pair is counted more, by its second subword
    spelled: np.ndarray         # share of each expert's words that its chain spells
    known: np.ndarray           # sorted hashes of common words
    own: np.ndarray             # what their frequency in each expert adds to their probability
    weights: dict[str, np.ndarray]

    @cached_property
    def chain(self) -> np.ndarray:
        """log P(next subword | subword, expert); the last id is the word boundary.

        Worked out where it is used, since it is many times larger than what it follows from.
        """
        chain = np.tile(self.usual, (EDGE + 1, 1))
        chain[self.seen] += self.counts
        chain = chain.reshape(EDGE + 1, EDGE + 1, -1)
        chain /= chain.sum(axis=1, keepdims=True)
        return np.log(chain, out=chain)

    def in_experts(self, words: Words) -> np.ndarray:
        """Probability in each expert of the distinct words of a block."""
        p = chain_probability(self.chain, words.ids, words.sizes) * self.spelled
        place, found = lookup(self.known, words.hashes)
        p[found] += self.own[place[found]]
        return np.maximum(p, 1e-37).astype(np.float32)


def lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def neighbours(ids: np.ndarray, sizes: np.ndarray, edge: int) -> np.ndarray:
    """The subword before each one in its word, ``edge`` for the first."""
    before = np.append(edge, ids[:-1])[:len(ids)].astype(np.int64)
    before[np.cumsum(sizes, dtype=np.int64) - sizes] = edge
    return before


def word_sums(table: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of the table's rows over each word; ``rows`` holds those of all words, one word after the other."""
    first, result = np.cumsum(sizes, dtype=np.int64) - sizes, np.zeros((len(sizes), table.shape[1]), table.dtype)
    order = np.argsort(-sizes, kind="stable")
    counts, first = sizes[order], first[order]
    n_long = int(np.searchsorted(-counts, -LONG_WORD))
    for i in range(n_long):
        for lo in range(first[i], first[i] + counts[i], 10_000):
            result[i] += table[rows[lo:min(lo + 10_000, first[i] + counts[i])]].sum(axis=0)
    for at in range(LONG_WORD):  # place by place, for all words that have so many
        n = int(np.searchsorted(-counts, -at))
        if n <= n_long:
            break
        result[n_long:n] += table.take(rows[first[n_long:n] + at], axis=0)
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return result.take(back, axis=0)


def chain_probability(chain: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    if not len(sizes):
        return np.zeros((0, chain.shape[2]))
    edge = chain.shape[0] - 1
    steps = word_sums(chain.reshape(-1, chain.shape[2]), neighbours(ids, sizes, edge) * (edge + 1) + ids, sizes)
    return np.exp(steps + chain[ids[np.cumsum(sizes) - 1], edge])


def vectors(table: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (word_sums(table, ids, sizes) / sizes[:, None]).astype(np.float32)


def beside(x: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """``x`` with more columns; a product with it then gives sums or adds terms without a pass of its own."""
    return np.concatenate([x, *(np.broadcast_to(c, x.shape[:-1])[..., None].astype(x.dtype) for c in columns)], axis=-1)


def turned(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def attend(x: np.ndarray, open_: np.ndarray, w: dict[str, np.ndarray], scored: int) -> tuple[np.ndarray, ...]:
    """Expert weights for the last ``scored`` places of each window.

    ``x`` (windows, places, size) holds each place's preceding word, ``open_`` whether there is one.
    A place sees the words before it and a start mark, never itself or what follows.  The
    attention is returned before its division by ``total``.
    """
    n, size = x.shape[1], np.sqrt(x.shape[2]).astype(x.dtype)
    q, k, v = x[:, n - scored:] @ w["Q"], x @ w["K"], x @ w["V"]
    distance = np.arange(n - scored, n)[:, None] - np.arange(n)[None, :]
    a = beside(q / size, 1) @ turned(beside(k, np.where(open_, 0, -1e9)))
    a += np.where(distance >= 0, -np.exp(w["fade"]) * distance, -1e9).astype(x.dtype)
    top = x.dtype.type(0)
    if a.max() > SAFE_POWER:
        top = np.maximum(a.max(axis=2, keepdims=True), 0)
        a -= top
    np.exp(a, out=a)
    out = a @ beside(v, 1)
    total = out[:, :, -1:] + np.exp(-top)
    out = out[:, :, :-1] / total
    gate = out @ w["G"] + w["b"]
    if np.abs(gate).max(initial=0) > SAFE_POWER:
        gate -= gate.max(axis=2, keepdims=True)
    gate = np.exp(gate)
    return gate / gate.sum(axis=2, keepdims=True), out, a, total, q, k, v


def gradients(x: np.ndarray, open_: np.ndarray, p: np.ndarray, w: dict[str, np.ndarray]) -> tuple[float, dict, np.ndarray]:
    """Mean log probability of windows, its gradient for the weights, and for ``x``."""
    n = x.shape[1]
    gate, out, a, weight, q, k, v = attend(x, open_, w, n)
    joint = gate * p
    total = joint.sum(axis=2, keepdims=True)
    count, size = p.shape[0] * n, np.sqrt(x.shape[2]).astype(x.dtype)
    d_gate = (joint / total - gate) / count
    d_out = d_gate @ w["G"].T / weight
    d_v = a.transpose(0, 2, 1) @ d_out
    d_s = beside(d_out, -(d_out * out).sum(axis=2)) @ turned(beside(v, 1))
    d_s *= a
    place = np.arange(n)
    d_q = d_s @ beside(k, 1, place)
    d_fade = (d_q[:, :, -2] * place - d_q[:, :, -1]).sum()
    d_q, d_k = d_q[:, :, :-2] / size, d_s.transpose(0, 2, 1) @ q / size

    def flat(z: np.ndarray) -> np.ndarray:
        return z.reshape(-1, z.shape[-1])

    grads = {"G": flat(out).T @ flat(d_gate), "b": d_gate.sum(axis=(0, 1)), "Q": flat(x).T @ flat(d_q),
             "K": flat(x).T @ flat(d_k), "V": flat(x).T @ flat(d_v), "fade": -np.exp(w["fade"]) * d_fade}
    return float(np.log(total).mean()), grads, d_q @ w["Q"].T + d_k @ w["K"].T + d_v @ w["V"].T


def memberships(counts: np.ndarray, profiles: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """How far each text belongs to each cluster, by its subword counts."""
    fit = counts @ np.log(profiles).T + np.log(shares)
    member = np.exp(fit - fit.max(axis=1, keepdims=True))
    member[member < 1e-9] = 0
    return member / member.sum(axis=1, keepdims=True)


def profiles_of(sums: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subword frequencies and share of each cluster, from its summed counts and memberships."""
    p = sums + 0.5
    return p / p.sum(axis=1, keepdims=True), members / max(members.sum(), 1e-9) + 1e-6


def first_profiles(counts: np.ndarray, k: int = EXPERTS) -> tuple[np.ndarray, np.ndarray]:
    """Clusters of some texts, started far apart: a mixture of multinomials."""
    shape = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    seeds = [int(counts.sum(axis=1).argmax())]
    near = shape @ shape[seeds[0]]
    for _ in range(k - 1):
        # The least similar texts are odd ones, so the seed is taken a little before the end.
        seeds.append(int(np.argsort(near)[len(near) // 50]))
        near = np.maximum(near, shape @ shape[seeds[-1]])
    member = np.eye(k)[(shape @ shape[seeds].T).argmax(axis=1)]
    for _ in range(15):
        found = profiles_of(member.T @ counts, member.sum(axis=0))
        member = memberships(counts, *found)
    return found


def untrained(pairs: np.ndarray, shares: np.ndarray, known: np.ndarray, known_counts: np.ndarray,
              seed: int = 1) -> AttentionModel:
    """The experts, from counts of subword pairs and of common words, with attention weights to start from."""
    table = pairs.reshape(EDGE + 1, EDGE + 1, -1)
    total, single = table[:, EDGE].sum(axis=0) + 1e-9, table.sum(axis=0) + 0.05
    usual = 5 * single / single.sum(axis=0)
    first = table[EDGE] + usual
    own = (1 - CHAIN_SHARE) * known_counts / total
    rng, k = np.random.default_rng(seed), table.shape[2]
    letters = np.log(first / first.sum(axis=0)) * 0.5 + np.log(table.sum(axis=0) + 1) * 0.5
    seen = np.flatnonzero(pairs.any(axis=1))
    w = {"E": letters - letters.mean(axis=1, keepdims=True), "Q": rng.normal(0, 0.02, (k, k)),
         "K": rng.normal(0, 0.02, (k, k)), "V": np.eye(k), "G": np.eye(k) * 4, "b": np.log(shares + 1e-3), "fade": np.array(-3.0)}
    return AttentionModel(seen, pairs[seen].astype(np.float32), usual.astype(np.float32),
                          (1 - own.sum(axis=0)).astype(np.float32), known, own.astype(np.float32),
                          {name: x.astype(np.float32) for name, x in w.items()})


class Trainer:
    """Gradient steps (Adam) on the attention weights, from those of ``model``."""

    def __init__(self, model: AttentionModel, seed: int = 1):
        self.model, self.w, self.steps = model, dict(model.weights), 0
        self.moment = {name: [np.zeros_like(x), np.zeros_like(x)] for name, x in self.w.items()}
        self.rng = np.random.default_rng(seed)

    def learn(self, words: Words, passes: int = 1) -> None:
        """Go over all words of a block ``passes`` times, each time in other windows."""
        p, length, n = self.model.in_experts(words), CONTEXT + SCORED, len(words.word)
        for _ in range(passes if n else 0):
            start = np.arange(-int(self.rng.integers(0, length)), n, length)
            start = self.rng.permutation(np.unique(np.clip(start, 0, max(0, n - length))))
            for i in range(0, len(start), TRAIN_BATCH):
                self.step(words, p, np.minimum(start[i:i + TRAIN_BATCH, None] + np.arange(length), n - 1))

    def step(self, words: Words, p: np.ndarray, place: np.ndarray) -> None:
        # Places of a window are consecutive words; the word before each place is its input.
        prior = np.maximum(place - 1, 0)
        open_ = (place > 0) & (words.text[prior] == words.text[place[:, -1:]])
        chosen, inverse = np.unique(words.word[prior], return_inverse=True)
        m = words.sizes[chosen].astype(np.int64)
        ids = words.ids[np.repeat(words.first[chosen] - np.cumsum(m) + m, m) + np.arange(m.sum())]
        x = vectors(self.w["E"], ids, m).take(inverse.reshape(prior.shape), axis=0)
        p, grads, d_x = p.take(words.word[place], axis=0), dict.fromkeys(self.w, 0), np.empty_like(x)
        for i in range(0, len(x), TOGETHER):
            part = slice(i, i + TOGETHER)
            _, found, d_part = gradients(x[part], open_[part], p[part], self.w)
            share = x.dtype.type(len(d_part) / len(x))
            d_x[part] = share * d_part
            for name, g in found.items():
                grads[name] = grads[name] + share * g
        k = d_x.shape[2]
        cell = inverse.reshape(-1, 1) * k + np.arange(k)
        d_word = np.bincount(cell.ravel(), d_x.ravel(), len(chosen) * k).reshape(-1, k)
        spread, cell = np.repeat(d_word / m[:, None], m, axis=0), ids[:, None] * np.int64(k) + np.arange(k)
        grads["E"] = np.bincount(cell.ravel(), spread.ravel(), (EDGE + 1) * k).reshape(-1, k)
        self.steps += 1
        for name, g in grads.items():
            mean, square = self.moment[name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.w[name] = (self.w[name] + LEARNING_RATE * (mean / (1 - 0.9**self.steps)) / (
                np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)).astype(np.float32)


def next_word_probabilities(p: np.ndarray, x: np.ndarray, start: np.ndarray, size: np.ndarray,
                            w: dict[str, np.ndarray], batch: int = TOGETHER) -> np.ndarray:
    """Probability of every word given the words before it in its text.

    ``p`` and ``x`` hold each word's expert probabilities and vector, ``start`` and ``size`` the
    words of each text.  Windows overlap: each scores its last ``SCORED`` places, once each, and has
    the ``CONTEXT`` places before them as context only.
    """
    result = np.zeros(len(p))
    n = -(-size // SCORED)
    text = np.repeat(np.arange(len(size)), n)
    first = start[text] + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * SCORED
    for lo in range(0, len(first), batch):
        own = text[lo:lo + batch]
        place = first[lo:lo + batch, None] + np.arange(-CONTEXT, SCORED)
        before = place - 1
        open_ = (before >= start[own][:, None]) & (before < (start + size)[own][:, None])
        gate = attend(x.take(np.where(open_, before, 0), axis=0), open_, w, SCORED)[0]
        scored = place[:, CONTEXT:]
        real = scored < (start + size)[own][:, None]
        result[scored[real]] = np.einsum("we,we->w", gate[real], p.take(scored[real], axis=0))
    return result
