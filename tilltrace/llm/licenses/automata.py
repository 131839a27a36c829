"""Compile licence templates into word-level automata and run them on a whole batch of texts at once.

A template is the text of a notice with two kinds of markup, which may be nested:

- `[...]` is an optional group.
- `{name:N}` is a wildcard that matches 0 to N words, such as a copyright holder or an address.

All other words are required and must match exactly. Case, punctuation and line breaks are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilltrace.llm.words import Words

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MARKUP = re.compile(r"(\[|\]|\{\w+:\d+\})")
_ANY_WORD = None


def tokenize_notices(texts: pa.Array) -> Words:
    """Tokenize texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    return words.respelled(
        pc.replace_substring_regex(words.vocabulary, SEPARATORS, " ")
    )


@dataclass
class Automaton:
    """A word-level NFA whose last state is the accepting state.

    State `i` consumes `steps[i]` and moves to `i + 1`, or takes an epsilon transition to one of `skips[i]`.
    """

    steps: list[str | None] = field(default_factory=list)
    skips: dict[int, list[int]] = field(default_factory=dict)

    @classmethod
    def compile(cls, template: str) -> Automaton:
        """Compile `template` into an automaton that accepts exactly the word sequences matching it."""
        automaton, open_groups, n_required = cls(), [], 0
        for part in _MARKUP.split(template):
            current_state = len(automaton.steps)
            if part == "[":
                open_groups.append(current_state)
            elif part == "]" and open_groups:
                automaton._skip(open_groups.pop(), current_state)
            elif part.startswith("{") and _MARKUP.fullmatch(part):
                automaton.steps += [_ANY_WORD] * int(part[:-1].partition(":")[2])
                for state in range(current_state, len(automaton.steps)):
                    automaton._skip(state, len(automaton.steps))
            elif set(part) & set("]{}"):
                raise ValueError(f"bad markup in template: {part!r}")
            else:
                words = tokenize_notices(pa.array([part]))
                automaton.steps += words.vocabulary.take(words.codes).to_pylist()
                n_required += 0 if open_groups else len(words.codes)
        if open_groups or not n_required or _ANY_WORD in automaton.first_words():
            raise ValueError(
                f"a template must close its regions, start with wording and have some: {template!r}"
            )
        return automaton

    def first_words(self, state: int = 0) -> set[str | None]:
        """Return the words that can be consumed next from `state`."""
        return set(self.steps[state : state + 1]).union(
            *map(self.first_words, self.skips.get(state, []))
        )

    def find(
        self, words: Words, word_codes: Mapping[str, int], starts: np.ndarray
    ) -> np.ndarray:
        """Return the best match, if any, at each of `starts`, as rows of (start, end, literal words matched).

        `word_codes` maps the template's words to vocabulary indices. All transitions lead forward, so one pass
        over the states advances all partial matches. The best match has the most literal words, with ties
        going to the shortest.
        """
        threads_by_state = {
            0: [np.column_stack([starts, starts, np.zeros_like(starts)])]
        }
        for state, word in enumerate(self.steps):
            if state not in threads_by_state:
                continue
            incoming = threads_by_state.pop(state)
            threads = (
                incoming[0]
                if len(incoming) == 1
                else np.unique(np.concatenate(incoming), axis=0)
            )
            active = threads[
                threads[:, 1] < words.offsets[words.text_at(threads[:, 0]) + 1]
            ]
            if word is not _ANY_WORD:
                active = active[words.codes[active[:, 1]] == word_codes[word]]
            if len(active):
                threads_by_state.setdefault(state + 1, []).append(
                    active + [0, 1, word is not _ANY_WORD]
                )
            for target in self.skips.get(state, []):
                threads_by_state.setdefault(target, []).append(threads)

        accepted = np.concatenate(
            threads_by_state.get(len(self.steps), [np.empty((0, 3), dtype=np.int64)])
        )
        accepted = accepted[
            np.lexsort((accepted[:, 1], -accepted[:, 2], accepted[:, 0]))
        ]
        return accepted[np.unique(accepted[:, 0], return_index=True)[1]]

    def _skip(self, source: int, target: int) -> None:
        if source < target:
            self.skips.setdefault(source, []).append(target)
