"""Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

END_TOKEN = ""


def ngrams(tokens: Sequence[str], order: int) -> list[tuple]:
    padded = [*[END_TOKEN] * (order - 1), *tokens, END_TOKEN]
    return [tuple(padded[start : start + order]) for start in range(len(tokens) + 1)]


def _discounts(counts: Counter) -> list[float]:
    n = Counter(counts.values())
    if all(n[k] for k in (1, 2, 3, 4)):
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return [0, *estimates]
    return [0, 0.5, 1, 1.5]


class ReferenceKneserNey:
    def __init__(self, sequences: Iterable[Sequence[str]], order: int):
        counts = Counter(
            ngram for tokens in sequences for ngram in ngrams(tokens, order)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for current_order in range(order, 0, -1):
            self.discounts[current_order] = _discounts(counts)
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: tuple, vocab_size: int) -> float:
        if not ngram:
            return 1 / vocab_size
        lower_order_prob = self.probability(ngram[1:], vocab_size)
        followers = self.followers[ngram[:-1]]
        if not followers:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in followers.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(followers.values())
