"""Porter stemmer, following "An algorithm for suffix stripping" (Porter, 1980).

It reproduces the widely used toolkit variant of the algorithm, which departs
from the paper in these ways:

* a few fixed forms (skies -> sky, dying -> die, ...) and words of one or two
  letters are returned unchanged by the rules;
* step 1a: a four-letter word ending in "ies" ends in "ie" (ties -> tie);
* step 1b: "ied" becomes "ie" on a four-letter word, else "i";
* step 1c: "y" becomes "i" only after a consonant that is not the first letter;
* step 2: "alli" -> "al" is tried first and the step then runs again; "bli" ->
  "ble" replaces "abli" -> "able"; "fulli" -> "ful" and "logi" -> "log" are
  added, the latter counting the "l" in the stem's measure;
* the *o condition (stem ends consonant-vowel-consonant, the last not w, x or
  y) also holds for a two-letter vowel-consonant stem.

Every rule list is searched for the first suffix the word ends with; when that
rule's condition fails, the word leaves the step unchanged.

The stemmer is a small per-word helper.  Spark applies it through an Arrow
batch UDF with a per-task cache (see ``tastemeter.operators.text``).
"""

from __future__ import annotations

_VOWELS = frozenset("aeiou")

# Words whose stem is fixed rather than derived by the rules.
FIXED_FORMS = {
    "skies": "sky",
    "sky": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "news": "news",
    "innings": "inning",
    "inning": "inning",
    "outings": "outing",
    "outing": "outing",
    "cannings": "canning",
    "canning": "canning",
    "howe": "howe",
    "proceed": "proceed",
    "exceed": "exceed",
    "succeed": "succeed",
}


def _consonants(word: str) -> list[bool]:
    """Which letters are consonants; y is one at the start and after a vowel."""
    flags: list[bool] = []
    for ch in word:
        flags.append(ch not in _VOWELS and (ch != "y" or not flags or not flags[-1]))
    return flags


def measure(stem: str) -> int:
    """Porter's m: the number of vowel-consonant sequences in ``stem``."""
    flags = _consonants(stem)
    return sum(after and not before for before, after in zip(flags, flags[1:]))


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _consonants(word)[-1]


def _cvc(word: str) -> bool:
    last = _consonants(word)[-3:]
    return last == [True, False, True] and word[-1] not in "wxy" or last == [False, True] and len(word) == 2


def _m_above(k: int):
    return lambda stem: measure(stem) > k


def _apply(word: str, rules) -> str:
    """First rule whose suffix the word ends with decides; a failed condition stops."""
    for suffix, replacement, condition in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            if condition is None or condition(stem):
                return stem + replacement
            return word
    return word


_STEP1A = (("sses", "ss", None), ("ies", "i", None), ("ss", "ss", None), ("s", "", None))

_STEP2_TAIL = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"), ("fulli", "ful"),
)

_STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
)

_STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)


def _step1a(word: str) -> str:
    if len(word) == 4 and word.endswith("ies"):
        return word[:-3] + "ie"
    return _apply(word, _STEP1A)


def _step1b(word: str) -> str:
    if word.endswith("ied"):
        return word[:-3] + ("ie" if len(word) == 4 else "i")
    if word.endswith("eed"):
        stem = word[:-3]
        return stem + "ee" if measure(stem) > 0 else word
    for suffix in ("ed", "ing"):
        if word.endswith(suffix) and _has_vowel(word[: -len(suffix)]):
            stem = word[: -len(suffix)]
            break
    else:
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if _double_consonant(stem):
        return stem if stem[-1] in "lsz" else stem[:-1]
    if measure(stem) == 1 and _cvc(stem):
        return stem + "e"
    return stem


def _step1c(word: str) -> str:
    if word.endswith("y") and len(word) > 2 and _consonants(word)[-2]:
        return word[:-1] + "i"
    return word


def _step2(word: str) -> str:
    if word.endswith("alli") and measure(word[:-4]) > 0:
        return _step2(word[:-4] + "al")
    rules = [(s, r, _m_above(0)) for s, r in _STEP2_TAIL]
    # The "l" of "logi" stays with the stem when its measure is taken.
    rules.append(("logi", "log", lambda stem: measure(word[:-3]) > 0))
    return _apply(word, rules)


def _step3(word: str) -> str:
    return _apply(word, [(s, r, _m_above(0)) for s, r in _STEP3])


def _step4(word: str) -> str:
    rules = []
    for suffix in _STEP4:
        if suffix == "ion":
            rules.append((suffix, "", lambda stem: measure(stem) > 1 and stem[-1] in "st"))
        else:
            rules.append((suffix, "", _m_above(1)))
    return _apply(word, rules)


def _step5(word: str) -> str:
    if word.endswith("e"):
        stem = word[:-1]
        m = measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            word = stem
    if word.endswith("ll") and measure(word[:-1]) > 1:
        word = word[:-1]
    return word


def stem(word: str) -> str:
    """Porter stem of a lower-case word."""
    word = word.lower()
    if word in FIXED_FORMS:
        return FIXED_FORMS[word]
    if len(word) <= 2:
        return word
    for step in (_step1a, _step1b, _step1c, _step2, _step3, _step4, _step5):
        word = step(word)
    return word
