"""Personal data found by weak supervision: labelers vote, expectation-maximisation weighs them.

Certain forms (a well-formed e-mail or network address, a card number that passes its check
digits, an international phone number) are personal data by definition: the base spans.
Other spans only may be: a phone number without its plus, a digit string that looks like a
card, a password or access key. For these candidates, and for the base spans as examples, three
kinds of labeler vote: patterns, gazetteers of telling prefixes, and the words before the span.

1. One pass over the texts finds base spans and candidates with their votes and shape.
2. Votes are counted per kind over all documents. Expectation-maximisation on these counts
   estimates how reliable each labeler is and how likely each combination of votes makes a
   span personal data. No labels are needed, and the counts' size does not grow with the text.
3. These probabilities train the final classifier, naive Bayes over a span's votes and shape,
   again on counts over all documents. Candidates it accepts are added to the base spans.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.storage import materialize

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "secret")

MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is entered at its start only and never given back, which finds the same
# matches as trying every position but takes linear time.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+")

# Words that announce a kind of personal data.
ANNOUNCING = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "payment", "account"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "secret": ("password", "passwd", "pwd", "token", "secret", "key", "login"),
}
# First characters that issuers and services give to their numbers and keys.
PREFIXES = {
    "email": (),
    "ip": ("10.", "127.", "172.", "192.168."),
    "card": ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    "phone": ("+1", "+33", "+34", "+39", "+44", "+49", "+86"),
    "secret": ("AKIA", "ASIA", "ghp_", "github_pat_", "glpat-", "sk-", "xoxb-", "xoxp-", "AIza"),
}


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Certain personal data: per kind the leftmost matches that do not overlap and pass their check."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and MAIL_NAME.match(text, start - 1, start):
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            spans.append(("email", start, free := host.end()))
        at = text.find("@", max(at + 1, free))
    for match in ADDRESS.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in DIGITS.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in match[0]) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def _candidates(text: str, base: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Spans that may be personal data and overlap neither a base span nor each other."""
    taken = sorted((start, end) for _, start, end in base)
    found = [("phone", *m.span()) for m in LOCAL_PHONE.finditer(text)]
    found += [("card", *m.span()) for m in DIGITS.finditer(text) if 13 <= sum(c.isdigit() for c in m[0]) <= 19]
    for match in TOKEN.finditer(text):
        if any(c in "0123456789" for c in match[0]) and any(c.isalpha() for c in match[0]):
            found.append(("secret", *match.span()))
    last, k = 0, 0
    for kind, start, end in sorted(found, key=lambda s: s[1]):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if start >= last and (k == len(taken) or taken[k][0] >= end):
            last = end
            yield kind, start, end


def _describe(text: str, kind: str, start: int, end: int, certain: bool) -> str:
    """A span's votes (pattern, gazetteer, context) and shape, as one short key."""
    span, before = text[start:end], text[max(0, start - 24) : start].lower()
    if kind == "secret":  # digits and letters change often in a random string, seldom in a word
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
        pattern = 4 * changes >= len(span)
    else:
        pattern = certain
    votes = (pattern, span.startswith(PREFIXES[kind]), any(word in before for word in ANNOUNCING[kind]))
    digits = 4 * sum(c.isdigit() for c in span) // len(span)
    return f"{''.join('01'[v] for v in votes)} {min(len(span) // 4, 12)} {digits} {int(certain)}"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind_of = pa.list_(pa.struct({"kind": pa.int32(), "start": pa.int64(), "end": pa.int64(), "look": pa.string()}))
    for batch in batches:
        rows = []
        for value in batch.column(1):
            text = value.as_py() or ""
            base = base_spans(text)
            spans = [(s, True) for s in base] + [(s, False) for s in _candidates(text, base)]
            rows.append([{"kind": KINDS.index(s[0]), "start": s[1], "end": s[2], "look": _describe(text, *s, certain)} for s, certain in spans])
        yield pa.record_batch([batch.column(0), pa.array(rows, kind_of)], ["doc_id", "spans"])


def reliabilities(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """How likely each combination of votes marks personal data, by expectation-maximisation.

    ``counts`` has the number of spans per combination (one ``0`` or ``1`` per labeler).
    Every labeler has an unknown rate of votes for true and for other spans; labelers are
    taken as independent given the truth. Starts from the share of votes in favour.
    """
    chance = {votes: (0.5 + votes.count("1")) / (1 + len(votes)) for votes in counts}
    total = sum(counts.values())
    for _ in range(rounds):
        weight = {side: {v: n * (chance[v] if side else 1 - chance[v]) for v, n in counts.items()} for side in (0, 1)}
        size = {side: sum(weight[side].values()) for side in (0, 1)}
        rate = {
            side: [(1 + sum(n for v, n in weight[side].items() if v[k] == "1")) / (2 + size[side]) for k in range(3)] for side in (0, 1)
        }
        # A labeler votes for true spans at least as often as for others, which fixes the sides.
        rate[0] = [min(a, b) for a, b in zip(rate[0], rate[1])]
        for votes in counts:
            odds = [(1 + size[side]) / (2 + total) for side in (0, 1)]
            for k, vote in enumerate(votes):
                for side in (0, 1):
                    odds[side] *= rate[side][k] if vote == "1" else 1 - rate[side][k]
            chance[votes] = odds[1] / sum(odds)
    return chance


def span_scores(looks: list[tuple[int, str, int]]) -> dict[tuple[int, str], float]:
    """Probability of each (kind, look) from naive Bayes taught by the labelers' votes.

    ``looks`` has (kind, look, count) over all documents, base spans included.
    """
    scores = {}
    for kind in range(len(KINDS)):
        own = [(look, n) for k, look, n in looks if k == kind]
        counts: dict[str, int] = defaultdict(int)
        for look, n in own:
            counts[look.split()[0]] += n
        chance = reliabilities(counts) if counts else {}
        sides = [defaultdict(float), defaultdict(float)]
        for look, n in own:
            votes, *shape, certain = look.split()
            true = 1.0 if certain == "1" else chance[votes]
            for side, share in ((1, true), (0, 1 - true)):
                for place, value in enumerate((votes, *shape)):
                    sides[side][place, value] += n * share
                sides[side]["all"] += n * share
        for look, _ in own:
            odds = [1.0, 1.0]
            for side in (0, 1):
                odds[side] = 1 + sides[side]["all"]
                for place, value in enumerate(look.split()[:-1]):
                    odds[side] *= (0.5 + sides[side][place, value]) / (4 + sides[side]["all"])
            scores[kind, look] = odds[1] / sum(odds)
    return scores


def find_personal_data(docs: DataFrame, accept: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per input row: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, the numbers of base spans; ``base_sha256``, the digest of the base spans
    written as ``kind:start:end``, by kind and start, joined by commas (code points, end
    exclusive); ``spans``, all spans written likewise, those the classifier adds included.
    Null counts as the empty text, which has none. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    span = "struct<kind:int, start:long, end:long, look:string>"
    found = materialize(texts.mapInArrow(_find, f"doc_id long, spans array<{span}>"), "spans")
    # Looks are a few thousand at most: votes, length class and share of digits per kind.
    looks = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.look").count().collect()
    accepted = [f"{kind} {look}" for (kind, look), score in span_scores([tuple(r) for r in looks]).items() if score >= accept]
    certain = F.filter("spans", lambda s: s["look"].endswith(" 1"))
    wanted = F.array(*map(F.lit, accepted)) if accepted else F.array().cast("array<string>")
    every = F.filter("spans", lambda s: s["look"].endswith(" 1") | F.array_contains(wanted, F.concat(s["kind"].cast("string"), F.lit(" "), s["look"])))

    def written(spans):
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(
            F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
        )

    kinds = F.transform(certain, lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(BASE)]
    return found.select("doc_id", *count, F.sha2(written(certain), 256).alias("base_sha256"), written(every).alias("spans"))
