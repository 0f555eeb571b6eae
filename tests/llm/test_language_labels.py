"""The labels of mixed texts against the plain word-by-word recurrence."""

import numpy as np
import pytest

from ledgerlens.llm.language_id import LanguageModel


def labels_word_by_word(scores, penalty):
    total, back = scores[0], []
    for row in scores[1:]:
        leader = int(total.argmax())
        stays = total >= total[leader] - penalty
        back.append(np.where(stays, np.arange(len(total)), leader))
        total = np.where(stays, total, total[leader] - penalty) + row
    path = [int(total.argmax())]
    for came in reversed(back):
        path.append(int(came[path[-1]]))
    return path[::-1]


@pytest.mark.parametrize("noise", [1.0, 5.0, 20.0])
@pytest.mark.parametrize("words", [1, 2, 63, 700, 1500])
def test_labels_equal_the_plain_recurrence(words, noise):
    random = np.random.default_rng(words)
    for languages in (1, 2, 5):
        scores = random.normal(size=(words, languages)) * noise
        for start in range(0, words, 40):
            scores[start:start + 40, random.integers(languages)] += 3
        scores[random.random(scores.shape) < 0.02] -= 1e6
        model = LanguageModel([], np.empty(0), np.empty(0), switch_penalty=30.0)
        assert model.labels(scores).tolist() == labels_word_by_word(scores, 30.0)
