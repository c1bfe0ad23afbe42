"""Synthetic training examples for the PII model, since the input corpus is unlabelled.

Random mentions are inserted into corpus passages. A mention is labelled as PII if it follows a cue word or
repeats part of another PII mention. The same forms also appear without either signal as negative examples, so
the model can only distinguish them by their context and skip edges.
"""

import re
import string
from collections.abc import Container
from random import Random

from footfall.llm.pii_patterns import (
    Span,
    extract_digits,
    luhn_remainder,
    pattern_spans,
)
from footfall.llm.pii_tokens import CUES, PLAIN_WORDS

# A text fragment and its PII kind, or None if it has no PII label.
LabelledFragment = tuple[str, str | None]

# Words always treated as common, so the CRF can learn the common-word feature even without a corpus.
EVERYDAY_WORDS = "back best day good house little long may new page small way well will young".split()

_PHONE_LIKE = re.compile(r"\+[0-9][ ().0-9-]{8}")
_CUE_WORDS = {word for words in CUES.values() for word in words}
_LISTED_WORDS = {word for words in PLAIN_WORDS.values() for word in words}


def generate_labelled_example(
    passage: str, common: Container[str], random: Random
) -> tuple[str, list[Span]]:
    """Insert synthetic mentions between the words of `passage` and return the text with its PII spans."""
    # Real PII may be surrounded by more PII that the patterns miss, which must not become a negative example.
    words = [
        word
        for word in passage.split(" ")
        if word.lower().strip(".,:") not in _CUE_WORDS
    ]
    if _PHONE_LIKE.search(passage) or any(map(pattern_spans, words)):
        words = [word for word in words if not extract_digits(word)]
    words += [_random_letters(random) for _ in range(10)] + random.sample(
        EVERYDAY_WORDS, 4
    )
    phrases: list[list[LabelledFragment]] = [[(word, None)] for word in words]
    plain = [
        word
        for word in words
        if word in common
        and word not in _LISTED_WORDS
        and re.fullmatch("[a-z]{3,}", word)
    ]
    name_generators = [
        _capitalized_negatives,
        *random.choices(
            [_titled_name_mentions, _addressed_name_mentions, _cue_only_negatives],
            [2, 1, 1],
            k=2,
        ),
    ]
    pattern_generators = random.sample(
        [
            _email_mentions,
            _phone_mentions,
            _cued_phone_mentions,
            _card_mentions,
            _ip_mentions,
            _run,
            _numeric_negatives,
        ],
        3,
    )
    for generator in name_generators + pattern_generators:
        for phrase in generator(random, plain):
            suffix = random.choice(
                ["", "", "", ",", ",", ".", ".", random.choice(["'s", *"!?:;"])]
            )
            phrases.insert(
                random.randrange(len(phrases) + 1), [*phrase, (suffix, None)]
            )

    text, spans = "", []
    for phrase in phrases:
        for fragment, kind in phrase:
            if kind:
                spans.append(
                    Span(kind, len(text), len(text) + len(fragment), base=False)
                )
            text += fragment
        text += "\n" if random.random() < 0.05 else " "
    return text, spans


def _random_letters(random: Random) -> str:
    return "".join(random.choices(string.ascii_lowercase, k=random.randint(4, 8)))


def _fill_digit_template(random: Random, *templates: str) -> str:
    """Pick one of `templates` and replace each # with a random digit."""
    return "".join(
        random.choice(string.digits) if char == "#" else char
        for char in random.choice(templates)
    )


def _random_card_number(random: Random) -> str:
    payload = _fill_digit_template(random, "#" * 15)
    return payload + str(-luhn_remainder(payload + "0") % 10)


def _random_cue(random: Random, cue_kind: str) -> LabelledFragment:
    return random.choice(CUES[cue_kind]) + random.choice([" ", ": "]), None


def _match_with_mentions(
    random: Random, match: str, mentions: list[LabelledFragment]
) -> list[list[LabelledFragment]]:
    """Return either a pattern match with its partial mentions, or the mentions alone as negative examples."""
    if random.random() < 0.5:
        return [[(match, None)], *([mention] for mention in mentions)]
    return [[(text, None)] for text, _ in mentions * random.randint(1, 2)]


def _cued_number_mentions(
    random: Random, number: str, kind: str
) -> list[list[LabelledFragment]]:
    """Return either `number` after a cue, with optional repeats, or without a cue as a negative example."""
    if random.random() < 0.6:
        return [
            [_random_cue(random, kind), (number, kind)],
            *[[(number, kind)]] * random.randrange(3),
        ]
    return [
        [
            (
                f"{random.choice([str.title, str.lower])(_random_letters(random))} {number}",
                None,
            )
        ]
    ] * random.randint(1, 2)


def _random_name(random: Random, plain: list[str]) -> list[str]:
    """Generate a name as a list of words ending in the surname, which is occasionally a common word."""
    given, middle, surname = (_random_letters(random).title() for _ in range(3))
    variants = [f"Mc{surname}", f"O'{surname}", f"{middle}-{surname}", surname.upper()]
    surname = random.choice(
        [*[surname] * 4, *variants, *[random.choice(plain).title()] * 2]
    )
    initials = [
        f"{given[0]}.",
        f"{given[0]}. {middle[0]}.",
        f"{given[0]}.{middle[0]}.",
        f"{given} {middle[0]}.",
    ]
    particle = random.choice(PLAIN_WORDS["particle"])
    prefix = random.choice(
        [
            *[""] * 6,
            *[given] * 5,
            *initials,
            f"{given} {middle}",
            particle,
            f"{given} {particle}",
        ]
    )
    return [*prefix.split(), surname]


def _cued_name_mentions(
    random: Random, plain: list[str], cue: str, name: list[str]
) -> list[list[LabelledFragment]]:
    """Return `name` after a cue, plus optional full or partial repeats in varying letter case."""
    parts = [word for word in name if len(word) > 3 and "." not in word] or name[-1:]
    lowercase = [word.lower() for word in parts if word.lower() not in plain]
    forms = [
        " ".join(name),
        *parts * 3,
        parts[-1].upper(),
        parts[-1].upper(),
        parts[-1].title(),
        *lowercase[-1:] * 3,
    ]
    repeats = [
        [(form, "name")] for form in random.choices(forms, k=random.randrange(4))
    ]
    nouns = [
        [(f"{random.choice(PLAIN_WORDS['article'])} {word}", None)]
        for word in lowercase
        if random.random() < 0.1
    ]
    return [[(cue, None), (" ".join(name), "name")], *repeats, *nouns]


def _titled_name_mentions(
    random: Random, plain: list[str]
) -> list[list[LabelledFragment]]:
    kind = random.choice(["short title", "short title", "ambiguous title", "title"])
    title = random.choice(CUES[kind]) + (
        " " if kind == "title" else random.choice([". ", ". ", ". ", " ", " ", "."])
    )
    prefix = random.choice(
        ["", "", "", "", f"{random.choice(CUES['greeting'])} ", "prof. "]
    )
    name = _random_name(random, plain)
    if kind == "short title" and random.random() < 0.15:
        return _cued_name_mentions(
            random,
            plain,
            title.replace(".", "").strip() + random.choice([" ", ". "]),
            [_random_letters(random)],
        )
    if kind != "ambiguous title" and title.endswith(" ") and random.random() < 0.1:
        return _cued_name_mentions(
            random, plain, (prefix + title).upper(), [word.upper() for word in name]
        )
    return _cued_name_mentions(
        random,
        plain,
        (prefix + title).title() if prefix or random.random() < 0.9 else title,
        name,
    )


def _addressed_name_mentions(
    random: Random, plain: list[str]
) -> list[list[LabelledFragment]]:
    """Generate a name that follows a greeting, a sign-off or a form field label."""
    separators = {
        "greeting": [" "],
        "closing": [",\n", ",\n", "\n", ", ", ",\n\n"],
        "name": [": ", ": ", " is "],
    }
    kind = random.choice(list(separators))
    cue = random.choice([str.title, str.title, str.lower])(random.choice(CUES[kind]))
    return _cued_name_mentions(
        random,
        plain,
        cue + random.choice(separators[kind]),
        _random_name(random, plain),
    )


def _cue_only_negatives(
    random: Random, plain: list[str]
) -> list[list[LabelledFragment]]:
    """Generate negative examples in which a cue word is not followed by a name."""
    role = random.choice(PLAIN_WORDS["role"])
    word = random.choice([_random_letters(random), random.choice(plain)])
    greeting, title, short_title = (
        random.choice(CUES[kind]) for kind in ("greeting", "title", "short title")
    )
    cue = random.choice(
        CUES[random.choice(["ambiguous title", "title", "greeting", "closing", "name"])]
    )
    link_word = random.choice(PLAIN_WORDS["link"])
    article = random.choice(PLAIN_WORDS["article"])
    phrases = [
        f"{greeting} {role}".title(),
        f"{random.choice([greeting, title])} {role}".title(),
        f"{cue}. {word.title()}",
        f"{random.choice([cue, cue.title()])} {word}",
        f"{cue}{random.choice([',', ':', ' is'])} {random.choice([word, role, article.title(), link_word.title()])}",
        f"{short_title.title()}{random.choice(['.', ''])} {random.choice([link_word, *PLAIN_WORDS['copula']])}",
        f"{article} {short_title} {word}",
        f"{random.choice(CUES['name'])} {word}".title(),
    ]
    return [
        [(phrase, None)]
        for phrase in [*random.sample(phrases, 5), role.title(), word.title()]
    ]


def _capitalized_negatives(
    random: Random, plain: list[str]
) -> list[list[LabelledFragment]]:
    """Generate name-like negative examples (headings, brands, all-caps text) with random punctuation and no cue."""
    phrase = " ".join(_random_name(random, plain))
    listed_words = sorted(_LISTED_WORDS)
    forms = random.choices(
        [phrase, phrase, phrase.upper(), phrase.lower()], k=random.randint(1, 3)
    )
    words = [
        random.choice(random.choice([plain, listed_words, [_random_letters(random)]]))
        for _ in range(4)
    ]
    apply_case = random.choice([str.upper, str.title])
    suffixes = (
        "".join(random.choices('..,,!!?*"-#\n', k=random.randrange(4))) for _ in words
    )
    noisy_text = " ".join(
        apply_case(word) + suffix for word, suffix in zip(words, suffixes)
    )
    return [
        [(form, None)]
        for form in [
            *forms,
            *[noisy_text] * random.randint(1, 3),
            *random.sample(listed_words, 2),
        ]
    ]


def _email_mentions(random: Random, plain: list[str]) -> list[list[LabelledFragment]]:
    is_common = random.random() < 0.3
    common_word = random.choice(
        random.choice([plain, plain, PLAIN_WORDS["role"], ["and", "for", "the", "und"]])
    )
    first = common_word if is_common else _random_letters(random)
    second = _random_letters(random)
    local_part = _fill_digit_template(
        random, f"{first}.{second}", f"{first}_{second}", f"{first}.##", f"{first}##"
    )
    name = (
        f"{first} {second}"
        if second in local_part and not is_common and random.random() < 0.5
        else first
    )
    mentions = [(local_part, "email"), (name.title(), None if is_common else "name")]
    return _match_with_mentions(
        random,
        f"{local_part}@{_random_letters(random)}.example",
        mentions + [(first, None)] * is_common,
    )


def _phone_mentions(random: Random, plain: list[str]) -> list[list[LabelledFragment]]:
    area, exchange, line = _fill_digit_template(random, "### ### ####").split()
    forms = [
        f"{exchange}-{line}",
        f"{area}-{exchange}-{line}",
        f"{area}.{exchange}.{line}",
        area + exchange + line,
    ]
    match = random.choice(
        [
            f"+1 ({area}) {exchange}-{line}",
            f"+49 {area} {exchange}{line}",
            f"+33{forms[-1]}",
        ]
    )
    return _match_with_mentions(
        random, match, [(random.choice([*forms, f"({area}) {forms[0]}"]), "phone")]
    )


def _cued_phone_mentions(
    random: Random, plain: list[str]
) -> list[list[LabelledFragment]]:
    number = _fill_digit_template(
        random,
        "###-####",
        "###-###-####",
        "(###) ###-####",
        "0### #######",
        "##########",
    )
    return _cued_number_mentions(random, number, "phone")


def _card_mentions(random: Random, plain: list[str]) -> list[list[LabelledFragment]]:
    if random.random() < 0.4:
        return _cued_number_mentions(
            random,
            _fill_digit_template(
                random, "#" * 16, "####-####-####-####", "#### #### #### ####"
            ),
            "card",
        )
    number = _random_card_number(random)
    return _match_with_mentions(random, number, [(number[-4:], "card")])


def _ip_mentions(random: Random, plain: list[str]) -> list[list[LabelledFragment]]:
    octets = [str(random.randrange(10, 256)) for _ in range(4)]
    return _match_with_mentions(
        random,
        ".".join(octets),
        [(random.choice(["", "ip-"]) + "-".join(octets), "ip")],
    )


def _run(random: Random, plain: list[str]) -> list[list[LabelledFragment]]:
    """Generate two adjacent numbers, which the patterns match as a single number and then reject."""
    phone = _fill_digit_template(
        random,
        "+1 (###) ###-####",
        "+1 ###-###-####",
        "+49 ### #######",
        "+33#########",
    )
    ip_address = ".".join(str(random.randrange(256)) for _ in range(4))
    numbers = [
        (_random_card_number(random), "card"),
        (phone, "phone"),
        (ip_address, "ip"),
        (_fill_digit_template(random, "20##-0#-1#"), None),
    ]
    first, second = random.choices(numbers, [3, 3, 1, 1], k=2)
    return [[first, (" ", None), second]]


def _numeric_negatives(
    random: Random, plain: list[str]
) -> list[list[LabelledFragment]]:
    """Generate non-PII numbers: counts, years, prices, dates, versions and serial numbers."""
    short_templates = ["#", "##", "###", "####", "#.#", "##.##", "+#", "+##", "(###)"]
    numbers = [
        _fill_digit_template(
            random,
            *short_templates,
            "20##-0#-1#",
            "#.##.#",
            "#" * 16,
            "#### ####",
            "a#f##c#",
        )
        for _ in range(3)
    ]
    cued_number = [
        _random_cue(random, random.choice(["phone", "card"])),
        (_fill_digit_template(random, *short_templates), None),
    ]
    return [cued_number, *([(number, None)] for number in random.choices(numbers, k=4))]
