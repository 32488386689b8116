"""A linear-chain conditional random field with two states, clean and toxic.

A token's toxic state scores the sum of its cues' weights plus a bias; the
clean state scores 0.  Tokens without cues all look the same to the model,
so stretches of them are one matrix power and only tokens with cues are
stepped through.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Powers of the plain step are tabled until one more token changes no share by more than this.
SETTLED = 1e-13
MOST_POWERS = 1 << 20


@dataclass
class ChainModel:
    """``bias``: a plain token's toxic score.  ``links[i, j]``: the score of state j after state i."""

    bias: float
    links: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        plain = np.exp(self.links) * np.array([1.0, np.exp(self.bias)])
        powers = [np.eye(2)]
        while len(powers) < 3 or len(powers) < MOST_POWERS and np.abs(powers[-1] - powers[-2]).max() > SETTLED:
            step = powers[-1] @ plain
            powers.append(step / step.sum())
        self.gaps = [tuple(p.ravel().tolist()) for p in powers]
        self.steps = tuple(np.exp(self.links).ravel().tolist())

    def marginals(self, places: list[int], scores: list[float], length: int) -> list[float]:
        """Forward-backward over a text of ``length`` tokens: the toxic probability of each token with cues.

        ``places`` are those tokens' positions in order, ``scores`` the sums of their cues' weights.
        """
        cc, ct, tc, tt = self.steps
        lift = [float(np.exp(min(self.bias + s, 50.0))) for s in scores]
        last = len(self.gaps) - 1
        # The first token follows nothing, so it has its own score only.
        clean, toxic, before, forward = 1.0, float(np.exp(self.bias)), 0, []
        for place, up in zip(places, lift):
            if place == 0:
                clean, toxic = 1.0, up
            else:
                a, b, c, d = self.gaps[min(place - before - 1, last)]
                clean, toxic = clean * a + toxic * c, clean * b + toxic * d
                clean, toxic = clean * cc + toxic * tc, (clean * ct + toxic * tt) * up
            total = clean + toxic
            clean, toxic, before = clean / total, toxic / total, place
            forward.append((clean, toxic))
        out = [0.0] * len(places)
        clean, toxic, after = 1.0, 1.0, length
        for i in range(len(places) - 1, -1, -1):
            a, b, c, d = self.gaps[min(after - places[i] - 1, last)]
            clean, toxic = a * clean + b * toxic, c * clean + d * toxic
            x, y = forward[i][0] * clean, forward[i][1] * toxic
            out[i] = y / (x + y)
            up = lift[i]
            clean, toxic = cc * clean + ct * up * toxic, tc * clean + tt * up * toxic
            total = clean + toxic
            clean, toxic, after = clean / total, toxic / total, places[i]
        return out


def train(token: np.ndarray, cue: np.ndarray, cues: int, labels: np.ndarray, steps: int = 150, rate: float = 0.15,
          shrink: float = 0.5) -> ChainModel:
    """Fit the model to labelled stretches of equal length by gradient ascent on the likelihood.

    ``labels`` is a matrix, one row per stretch, 1 for toxic tokens.  Token
    number ``token[k]``, counted through the rows, has the cue ``cue[k]``.
    """
    rows, length = labels.shape
    # Position by position, so that each step works on whole columns: one number per stretch and state.
    place = token % length * rows + token // length
    values = np.zeros(cues + 5)
    values[-5] = -3.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    observed = np.zeros((2, 2))
    np.add.at(observed, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    forward, marginal = np.empty((length, rows)), np.empty((length, rows))
    for step in range(1, steps + 1):
        weights, bias, links = values[:cues], values[cues], values[cues + 1:].reshape(2, 2)
        score = np.bincount(place, weights=weights[cue], minlength=rows * length).reshape(length, rows) + bias
        lift, move = np.exp(np.clip(score, -50, 50)), np.exp(links)
        (cc, ct), (tc, tt) = move
        # ``forward`` holds the toxic state's share; the clean one has the rest.
        forward[0] = lift[0] / (1 + lift[0])
        for t in range(1, length):
            toxic = forward[t - 1]
            clean = 1 - toxic
            up = (clean * ct + toxic * tt) * lift[t]
            forward[t] = up / (clean * cc + toxic * tc + up)
        expected = np.zeros((2, 2))
        back_clean, back_toxic = np.ones(rows), np.ones(rows)
        marginal[-1] = forward[-1]
        for t in range(length - 1, 0, -1):
            lifted = back_toxic * lift[t]
            from_clean, from_toxic = cc * back_clean + ct * lifted, tc * back_clean + tt * lifted
            toxic = forward[t - 1]
            clean = 1 - toxic
            both = clean * from_clean + toxic * from_toxic
            marginal[t - 1] = toxic * from_toxic / both
            clean, toxic = clean / both, toxic / both
            expected += move * [[clean @ back_clean, clean @ lifted], [toxic @ back_clean, toxic @ lifted]]
            total = from_clean + from_toxic
            back_clean, back_toxic = from_clean / total, from_toxic / total
        miss = labels.T - marginal
        slope = np.concatenate([np.bincount(cue, weights=miss.ravel()[place], minlength=cues), [miss.sum()],
                                (observed - expected).ravel()]) - shrink * values
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ChainModel(float(values[cues]), values[cues + 1:].reshape(2, 2), values[:cues])
