"""Personal data replaced by surrogates of the same kind.

Email addresses, phone numbers, network addresses, card and social security
numbers and names after a form of address are found by pattern. Once a name is known in
a document, its other mentions there count too, also without a form of address.
Each entity is
replaced by a surrogate drawn with a secret key: the same entity gets the same
surrogate in every document, punctuation, length and letter case are kept, card
numbers keep a valid check digit, and names keep their script and, where the form
of address tells it, their gender. Initials become other letters; being so few,
they may fall together.

Before texts are rewritten, the surrogates of all distinct entities of the
corpus are compared with each other and with the entities themselves. Where
two entities would get one surrogate, or a surrogate is somebody's real entry,
it is drawn again until all are distinct. Only these few redrawn entities travel
to the documents that mention them; all other surrogates are computed in place.

Null texts stay null. Repeated rows are rewritten alike.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from hashlib import blake2b
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.documents import map_rows, stored

_ADDRESS_FORMS = {"f": "Mrs Ms Miss Mme Mlle Frau Sra Señora Señorita Г-жа Κυρία", "m": "Mr Herr Sr Señor Г-н Κύριος",
                  "any": "Dr Prof Mx"}
_EMAIL = re.compile(r"[^\W_][\w.+%-]*@[^\W_](?:[\w-]*\.)+[^\W\d_]{2,}")
_NUMBER = re.compile(r"(?<![\w.])(?:(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)|(?P<ssn>\d{3}-\d\d-\d{4})"
                     r"|(?P<phone>\+\d[\d ().-]{7,17}\d|\(\d{3}\) ?\d{3}[ -]\d{4}"
                     # ten digits with even separators, unless they begin a card number
                     r"|(?!\d(?:[ -]?\d){12,18}(?![ -]?\d))(?:1[ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4})"
                     r"|(?P<card>\d(?:[ -]?\d){12,18}))(?!\w)")
_WORD_OF_NAME = r"(?:[^\W\d_]\.|[^\W\d_]+(?:['’-][^\W\d_]+)*)"
_NAME = re.compile(r"(?<!\w)(?:" + "|".join(f"(?P<{gender}>{'|'.join(forms.split())})" for gender, forms in _ADDRESS_FORMS.items())
                   + rf")\.? (?=(?P<name>{_WORD_OF_NAME}(?: {_WORD_OF_NAME}){{0,4}}))")
#: Syllables for made-up names: Latin, Cyrillic and Greek, each with a female and a male ending.
_SYLLABLES = {
    "latin": ("ba be bo da do el fa ga ha jo ka le li lo ma mi mo na ne no pa ra re ri ro sa si ta te to va vi", "na", "no"),
    "cyrillic": ("ба бе бо ва ве да до ка ко ла ле ли ма ми мо на не но па ра ре ро са се та те то", "на", "ин"),
    "greek": ("βα γα δα κα κο λα λε λι μα με μο να νε νι πα ρα ρε ρι σα σι τα τε τι", "να", "νος"),
}

Entity = tuple[str, str]


def names_in(text: str) -> list[tuple[int, int, str, str]]:
    """Like :func:`entities_in` for the words of names: those after forms of address, and their other mentions."""
    found, kinds = [], {}
    for m in _NAME.finditer(text):
        words = list(takewhile(lambda w: w[0][0].isupper(), re.finditer(_WORD_OF_NAME, m["name"])))
        for i, w in enumerate(words):
            start, end = m.start("name") + w.start(), m.start("name") + w.end()
            if w[0].endswith("."):
                found.append((start, end, "initial", w[0]))
                continue
            # the last word is the surname, which all genders share
            kind = "surname" if i == len(words) - 1 else f"given_{next(g for g in _ADDRESS_FORMS if m[g])}"
            if kinds.get(w[0].lower(), "given_any") == "given_any":
                kinds[w[0].lower()] = kind
    if kinds:
        known = "|".join(map(re.escape, sorted(kinds, key=len, reverse=True)))
        found += [(m.start(), m.end(), kinds[m[0].lower()], m[0])
                  for m in re.finditer(rf"(?<![\w'’-])(?:{known})(?!\w)", text, re.IGNORECASE) if m[0][0].isupper() and m[0].lower() in kinds]
    return found


def entities_in(text: str) -> list[tuple[int, int, str, str]]:
    """start, end, kind and written form of every entity of a text, in order and without overlaps."""
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email", m[0]) for m in _EMAIL.finditer(text)]
    for m in _NUMBER.finditer(text):
        if m.lastgroup != "ip" or all(int(part) < 256 for part in m[0].split(".")):
            found.append((m.start(), m.end(), m.lastgroup, m[0]))
    found += names_in(text)
    found.sort()
    kept, end = [], 0
    for entity in found:
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


def canonical(kind: str, written: str) -> str:
    """What all written forms of one entity share."""
    return written.lower() if kind in ("email", "surname", "initial") or kind.startswith("given") else re.sub(r"[^\d.]" if kind == "ip" else r"\D", "", written)


class Surrogates:
    """Draws surrogates with a secret key."""

    def __init__(self, key: bytes):
        self.key = blake2b(key).digest()[:32]

    def draw(self, kind: str, entity: str, attempt: int) -> Callable[[int], int]:
        """A source of numbers below a given limit that is fixed by key, entity and attempt."""
        state = [0]

        def below(limit: int) -> int:
            state[0] += 1
            digest = blake2b(f"{kind}\0{entity}\0{attempt}\0{state[0]}".encode(), key=self.key, digest_size=8).digest()
            return int.from_bytes(digest, "big") % limit
        return below

    def of(self, kind: str, entity: str, attempt: int = 0) -> str:
        """The surrogate of an entity in its canonical form."""
        below = self.draw(kind, entity, attempt)
        if kind == "ip":
            return ".".join(str(1 + below(254)) for _ in range(4))
        if kind == "email":
            local, _, domain = entity.rpartition("@")
            host, _, top = domain.rpartition(".")
            longer = "x" * (attempt // 4)  # very short addresses run out of surrogates
            return f"{self._letters(local + longer, below)}@{self._letters(host, below)}.{top}"
        if kind == "initial":
            return self._letters(entity, below)
        if kind == "surname" or kind.startswith("given"):
            # O'Brien and Anna-Maria keep their parts
            parts = re.split(r"(['’-])", entity)
            return "".join(part if i % 2 else self._name(kind, part, attempt, below) for i, part in enumerate(parts))
        digits = [str(1 + below(9)), *(str(below(10)) for _ in entity[1:])]
        if kind == "phone" and len(digits) > 10:
            digits[:len(digits) - 10] = entity[:len(digits) - 10]  # the country stays
        if kind == "card":
            digits[0] = entity[0]
            if _luhn(entity) == 0:
                digits[-1] = "0"
                digits[-1] = str(-_luhn("".join(digits)) % 10)
        return "".join(digits)

    @staticmethod
    def _letters(text: str, below: Callable[[int], int]) -> str:
        return "".join(str(below(10)) if c.isdigit() else chr(ord("a") + below(26)) if c.isalpha() else c for c in text)

    @staticmethod
    def _name(kind: str, entity: str, attempt: int, below: Callable[[int], int]) -> str:
        script = "greek" if "Ͱ" <= entity[0] <= "Ͽ" else "cyrillic" if "Ѐ" <= entity[0] <= "ӿ" else "latin"
        syllables, female, male = _SYLLABLES[script]
        choices = syllables.split()
        stem = "".join(choices[below(len(choices))] for _ in range(3 + attempt // 4))
        return stem + {"given_f": female, "given_m": male}.get(kind, "")


def _luhn(digits: str) -> int:
    """The Luhn check sum, 0 for a valid card number."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def in_form_of(written: str, kind: str, surrogate: str) -> str:
    """A surrogate with the punctuation and letter case of the entity as it was written."""
    if kind in ("phone", "card", "ssn"):
        digits = iter(surrogate)
        return re.sub(r"\d", lambda _: next(digits), written)
    if kind in ("email", "ip"):
        return surrogate
    whole = len(written) > 1 and written.isupper()
    return surrogate.upper() if whole else re.sub(r"[^\W\d_]+", lambda part: part[0].capitalize(), surrogate)


def redrawn_entities(entities: DataFrame, key: bytes) -> DataFrame:
    """kind, entity, attempt of the entities whose first surrogate was taken.

    ``entities`` has the distinct entities of the corpus as ``kind`` and ``entity``. Of several
    entities with one surrogate, the first in order keeps it.
    """
    def drawn(rows: DataFrame) -> DataFrame:
        def make():
            of = Surrogates(key).of
            return lambda kind, entity, attempt: (kind, entity, attempt, of(kind, entity, attempt))
        return map_rows(rows.select("kind", "entity", "attempt"), make,
                        "kind string, entity string, attempt int, surrogate string")

    current = stored(drawn(entities.withColumn("attempt", F.lit(0))), "surrogates")
    while True:
        holders = (current.groupBy("kind", "surrogate")
                   .agg(F.count("*").alias("n"), F.min(F.struct("attempt", "entity")).alias("holder")))
        shared = holders.where(F.col("n") > 1)
        taken = (current.join(shared, ["kind", "surrogate"])
                 .where(F.struct("attempt", "entity") != F.col("holder")).select("kind", "entity"))
        real = entities.select("kind", F.col("entity").alias("surrogate"))
        again = stored(taken.unionByName(current.join(real, ["kind", "surrogate"], "left_semi").select("kind", "entity"))
                       .distinct(), "taken-surrogates")
        if again.isEmpty():
            return current.where(F.col("attempt") > 0).select("kind", "entity", "attempt")
        redraw = current.join(again, ["kind", "entity"]).withColumn("attempt", F.col("attempt") + 1)
        current = stored(current.join(again, ["kind", "entity"], "left_anti").unionByName(drawn(redraw)), "surrogates")


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text, n_replaced: every text with surrogates in place of personal data."""
    text = F.col("text").cast("string")
    row_key = F.xxhash64("doc_id", "text").alias("row_key")

    def find():
        def row(key_of_row, content):
            names = {(kind, canonical(kind, written)) for *_, kind, written in entities_in(content or "")}
            return key_of_row, [dict(kind=kind, entity=entity) for kind, entity in sorted(names)]
        return row

    # initials are too few to be told apart
    mentions = stored(map_rows(docs.select(row_key, text), find,
                               "row_key bigint, entities array<struct<kind:string,entity:string>>")
                      .select("row_key", F.explode("entities").alias("e")).select("row_key", "e.kind", "e.entity").where(F.col("kind") != "initial"), "mentions")
    redrawn = redrawn_entities(stored(mentions.select("kind", "entity").distinct(), "entities"), key)
    exceptions = stored(mentions.join(redrawn, ["kind", "entity"]).distinct()
                        .groupBy("row_key").agg(F.collect_list(F.struct("kind", "entity", "attempt")).alias("redrawn")),
                        "redrawn-mentions")

    def rewrite():
        surrogates = Surrogates(key)

        def row(doc_id, content, redrawn_here):
            if content is None:
                return doc_id, None, 0
            attempts = {(r["kind"], r["entity"]): r["attempt"] for r in redrawn_here or ()}
            parts, end, found = [], 0, entities_in(content)
            for start, stop, kind, written in found:
                entity = canonical(kind, written)
                surrogate = surrogates.of(kind, entity, attempts.get((kind, entity), 0))
                parts += content[end:start], in_form_of(written, kind, surrogate)
                end = stop
            return doc_id, "".join(parts) + content[end:], len(found)
        return row

    rows = docs.select("doc_id", text.alias("text"), row_key).join(exceptions, "row_key", "left")
    return map_rows(rows.select(F.col("doc_id").cast("bigint"), "text", "redrawn"), rewrite,
                    "doc_id bigint, text string, n_replaced int")
