"""Replaces personal data by keyed surrogates of the same type and format.

Email addresses, phone, card and account numbers (IBAN), network addresses, secrets, cloud keys and titled names are
found in whole texts, and so are all other mentions of those names in the same text, by any
of their words. A surrogate is the next value on a keyed cycle through all values of
the same shape, so the same value always gets the same surrogate, different values never
share one, and none stands for itself; no table of replacements is kept anywhere. Digits
stay digits, letters keep their case and alphabet, card numbers keep a right or wrong check
digit, and given names keep their gender.
"""

from __future__ import annotations

import functools
import hashlib
import ipaddress
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.feistel import Cycle
from orderflow.llm.flat import strings

TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora господин госпожа".split()
#: Words that often begin a sentence. One that follows a name is no mention of it elsewhere.
ORDINARY = set("""
    A After All An And As At Before But By Did Do Does For From Had Has Have He Her Here His How If In Is It Its My No Not Now
    Of On Or Our She So That The Their Then There These They This Those To Was We Were What When Where Who Why With Yes You Your
    Aber Als Am Auch Das Der Die Ein Eine Er Es Ich Im Ist Nach Sie Und Wir Au Avec Ce Cette Dans Elle Elles Et Il Ils Je La Le
    Les Mais Nous Pour Un Une Vous Con De El Ella Ellos En Era Los Las Para Pero Por Su Una Yo
    А В Вы Для Его Ее И Из К Как Мы На Не Но Он Она Они По С Так То Что Это Я""".split())
#: Words in lower case that stand inside names.
PARTICLES = set("af al bin binti da de del della den der di do dos du e el ibn la le ten ter van vom von y zu zum zur".split())
#: Given names by gender and script.
GIVEN = {
    ("m", "latin"): "James John Robert Michael David Thomas Peter Paul Hans Karl Pierre Louis Carlos Miguel Daniel Mark".split(),
    ("f", "latin"): "Mary Anna Laura Susan Linda Emma Julia Clara Greta Heidi Marie Sophie Carmen Lucia Nina Alice".split(),
    ("m", "cyrillic"): "Иван Пётр Сергей Олег Борис Павел Андрей Антон".split(),
    ("f", "cyrillic"): "Анна Мария Ольга Ирина Елена Нина Вера Дарья".split(),
}
#: Letters that may stand for each other, so that a surrogate can be read aloud.
ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "0123456789",
             "áéíóúàèìòùâêîôûäöü", "αεηιουω", "βγδζθκλμνξπρστφχψ",
             # Hebrew, Arabic, Devanagari, Hiragana, Katakana, Han and Hangul, by code point.
             *["".join(map(chr, range(first, last + 1))) for first, last in (
                 (0x5D0, 0x5EA), (0x620, 0x64A), (0x905, 0x939), (0x3041, 0x3096), (0x30A1, 0x30FA), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3))])
ALPHABET_OF = {c: letters for letters in ALPHABETS for c in letters}

_LETTER = r"[^\W\d_]"
_APOSTROPHE = rf"['’](?!(?i:s|m|d|t|ll|ve|re)\b)(?={_LETTER})"
#: Scripts in which one letter can be a name.
_SYLLABLE = r"[\u3041-\ud7a3]"
_WORD = rf"(?:{_LETTER}{{2,}}|{_SYLLABLE}|{_LETTER}(?={_APOSTROPHE}))(?:{_APOSTROPHE}{_LETTER}+)*"
_NAME = rf"(?:{_LETTER}\.(?:[ -]?{_LETTER}\.)*|{_WORD}(?:-{_WORD})*)"
#: An initial or a word of a name.
NAME_PART = re.compile(rf"{_LETTER}\.|{_WORD}")
PATTERNS = {
    "cloud_key": r"\b(?:AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|xox[abprs]-|sk_live_)(?P<cloud_key_value>[\w-]{16,})",
    "iban": r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
    "ipv6": r"(?<![\w:.])(?=[\da-fA-F:]*\d)[\da-fA-F]{0,4}(?::[\da-fA-F]{0,4}){3,7}(?![\w:])",
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b[\"']?\s*[:=]\s*[\"']?)(?P<secret_value>[\w/+~.-]{8,})|\b(?=[a-f]*\d)[0-9a-f]{32,}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){2,3}(?!\d)",
    "name": rf"\b(?:{'|'.join(TITLES)})\.?\s(?P<name_value>{_NAME})",
}
NAME = re.compile(_NAME)
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: What a text must hold to be searched at all.
SUSPECT = rf"[0-9@=:]|(?:{'|'.join(TITLES)})"


#: Characters that are replaced at once.
PIECE = 128


@functools.lru_cache(4096)
def _cycle(size: int, key: str) -> Cycle:
    return Cycle(size, key)


def next_of_shape(value: str, key: str) -> str:
    """The next value on the keyed cycle of all values of this shape. Case is put back on. In a
    long value, each piece has a cycle of its own that depends on all pieces before it."""
    if len(value) > PIECE:
        before, out = hashlib.blake2b(key.encode()), []
        for at in range(0, len(value), PIECE):
            piece = value[at : at + PIECE]
            out.append(next_of_shape(piece, before.hexdigest()))
            before.update(piece.lower().encode("utf-8", "surrogatepass"))
        return "".join(out)
    lower = [c.lower() if len(c.lower()) == 1 else c for c in value]
    places = [ALPHABET_OF.get(c) for c in lower]
    size = number = 0
    shape = "".join(p[0] if p else c for p, c in zip(places, lower))
    size = 1
    for letters, c in zip(places, lower):
        if letters:
            number, size = number * len(letters) + letters.index(c), size * len(letters)
    if size == 1:
        return value
    number, out = _cycle(size, f"{key}/{shape}").after(number), []
    for letters, c in zip(reversed(places), reversed(lower)):
        if letters:
            number, at = divmod(number, len(letters))
            c = letters[at]
        out.append(c)
    return "".join(c.upper() if old.isupper() else c for c, old in zip(reversed(out), value))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _relaid(digits: str, form: str) -> str:
    """The digits in place of those of `form`."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdecimal() else c for c in form)


def _numbers(value: str, key: str, kind: str) -> str:
    digits = "".join(str(int(c)) for c in value if c.isdecimal())
    kept = digits[:1] if kind == "phone" and value[0] == "+" else ""
    new = digits[len(kept):]
    while True:
        new = next_of_shape(new, f"{key}/{kind}{kept}")
        if kind != "card" or passes_luhn(new) == passes_luhn(digits):
            return _relaid(kept + new, value)


def _address(value: str, key: str) -> str:
    number = int.from_bytes(bytes(map(int, value.split("."))))
    return ".".join(map(str, _cycle(1 << 32, f"{key}/ip").after(number).to_bytes(4)))


def _long_address(value: str, key: str) -> str:
    return str(ipaddress.IPv6Address(_cycle(1 << 128, f"{key}/ipv6").after(int(ipaddress.IPv6Address(value)))))


def is_long_address(value: str) -> bool:
    """Whether this is an IPv6 address of three groups or more; with fewer, it may be a slice in code."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) > 2


def iban_remainder(account: str) -> int:
    """What dividing by 97 leaves; 1 for a right account number. No blanks."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _iban(value: str, key: str) -> str:
    """Another account of the same country and length, with right check digits."""
    plain = value.replace(" ", "")
    country, account = plain[:2], next_of_shape(plain[4:], f"{key}/iban/{plain[:2]}")
    rest = iter(f"{country}{98 - iban_remainder(country + '00' + account):02}{account}")
    return "".join(c if c == " " else next(rest) for c in value)


#: What a match must pass besides its pattern.
PROVEN = {"iban": lambda value: iban_remainder(value.replace(" ", "")) == 1, "ipv6": is_long_address}


def _name(word: str, key: str) -> str:
    """A given name of the lists becomes another of its list, any other word stays outside them."""
    listed = word.capitalize()
    for (gender, script), names in GIVEN.items():
        if listed in names:
            new = names[_cycle(len(names), f"{key}/given/{gender}/{script}").after(names.index(listed))]
            return new.upper() if word.isupper() else new
    while True:
        word = next_of_shape(word, f"{key}/name")
        if not any(word.capitalize() in names for names in GIVEN.values()):
            return word


def surrogate(kind: str, value: str, key: str) -> str:
    """What stands for the value wherever it occurs."""
    if kind in ("phone", "card"):
        return _numbers(value, key, kind)
    if kind == "ip":
        return _address(value, key)
    if kind == "ipv6":
        return _long_address(value, key)
    if kind == "iban":
        return _iban(value, key)
    if kind == "email":
        body, dot, top = value.rpartition(".")
        return next_of_shape(body, f"{key}/email") + dot + top
    if kind == "name":
        return re.sub(r"[^\s.-]+", lambda word: word[0] if word[0] in PARTICLES else _name(word[0], key), value)
    return next_of_shape(value, f"{key}/{kind}")


def _name_end(text: str, start: int) -> int:
    """Where the name ends that starts here; the start itself if there is none. Letters of some
    scripts have no case. A particle counts if more of the name follows it."""
    end = at = start
    while word := NAME.match(text, at):
        small = word[0][0].islower()
        if word[0] in ORDINARY or word[0] in TITLES or small and word[0] not in PARTICLES:
            break
        end = end if small else word.end()
        at = word.end() + 1
        if not text[word.end() : at].isspace():
            break
    return end


def _patterned(text: str) -> Iterator[tuple[str, int, int]]:
    """(type, start, end) of what the patterns find, names only after a title."""
    at = 0
    while m := ENTITY.search(text, at):
        kind = next(k for k in PATTERNS if m[k] is not None)
        if kind in PROVEN and not PROVEN[kind](m[0]):
            at = m.start() + 2
            continue
        group = f"{kind}_value" if f"{kind}_value" in m.groupdict() and m[f"{kind}_value"] else kind
        start, end = m.span(group)
        at = m.end()
        if kind == "name":
            at = end = _name_end(text, start)
        if kind == "phone" and sum(c.isdecimal() for c in m[0]) < (8 if m[0][0] in "+(" else 9):
            continue
        if start < end:
            yield kind, start, end


def _mentions(text: str, known: set[str], start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Runs of known parts of names within this range that hold more than initials."""
    runs: list[list[re.Match]] = []
    for part in NAME_PART.finditer(text, start, end):
        if part[0] in known:
            if runs and text[runs[-1][-1].end() : part.start()] in ("", " ", "-", "\n"):
                runs[-1].append(part)
            else:
                runs.append([part])
    for run in runs:
        if any(part[0][-1] != "." for part in run):
            yield "name", run[0].start(), run[-1].end()


def entities(text: str) -> Iterator[tuple[str, int, int]]:
    """(type, start, end) of each piece of personal data, in order."""
    found = list(_patterned(text))
    parts = {part for kind, start, end in found if kind == "name" for part in NAME_PART.findall(text[start:end])}
    known = {part for part in parts if not part[0].islower()} - ORDINARY
    known |= {part.upper() for part in known}
    at = 0
    for kind, start, end in found:
        if known:
            yield from _mentions(text, known, at, start)
        yield kind, start, end
        at = end
    if known:
        yield from _mentions(text, known, at, len(text))


def replace_entities(text: str, key: str) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and (type, value, surrogate) of each place."""
    parts, found, at = [], [], 0
    for kind, start, end in entities(text):
        new = surrogate(kind, text[start:end], key)
        parts += [text[at:start], new]
        found.append((kind, text[start:end], new))
        at = end
    return "".join([*parts, text[at:]]) if found else text, found


FOUND = pa.list_(pa.struct([("type", pa.string()), ("value", pa.string()), ("surrogate", pa.string())]))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """All columns of docs, the text with surrogates in place of personal data, and `replaced`:
    an array of (type, value, surrogate) in order. Null text stays null with an empty array.
    A column of docs named `replaced` gives way to the new one.

    `key` is secret: who has it can turn surrogates back. Drop `replaced` before publishing."""
    docs = docs.drop("replaced")
    column = docs.columns.index(text)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays, texts = list(batch.columns), batch.column(column)
            rows = pc.indices_nonzero(pc.match_substring_regex(strings(texts), SUSPECT)).to_pylist()
            new, found = dict(), [[]] * len(texts)
            for i in rows:
                value = texts[i].as_py()
                changed, places = replace_entities(value, key)
                if places:
                    new[i] = changed
                    found[i] = [dict(zip(("type", "value", "surrogate"), p)) for p in places]
            if new:
                mask = pa.array([i in new for i in range(len(texts))])
                arrays[column] = pc.replace_with_mask(texts, mask, pa.array(list(new.values()), texts.type))
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(found, FOUND)], [*batch.schema.names, "replaced"])

    place = T.StructType().add("type", "string").add("value", "string").add("surrogate", "string")
    schema = docs.select(*docs.columns).schema.add("replaced", T.ArrayType(place))
    return docs.mapInArrow(replace, schema)


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one value of a type: type, surrogate, values. No
    rows means that distinct people stay distinct. Spellings that differ in case or in the
    separators of a number are one value."""
    places = replaced.select(F.explode("replaced").alias("r")).select("r.*")
    plain = lambda c: F.when(F.col("type").isin("phone", "card"), F.regexp_replace(c, r"\D", "")).otherwise(F.lower(c))
    return places.select("type", plain("value").alias("value"), plain("surrogate").alias("surrogate")).distinct().groupBy(
        "type", "surrogate").agg(F.count("*").alias("values")).where("values > 1")
