"""Replacement of personal data and credentials by surrogates of the same kind and format.

A surrogate is a keyed permutation of the original among all strings of its format: letters
become letters of the same case, digits digits, and separators stay. The same original therefore
gets the same surrogate in every document, and two originals of one format never share one, with
no table of what was seen. Given names are permuted among names of their gender and script.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.llm.memory import frees_memory
from shoal.llm.staging import free_name

#: Given names by gender and script; a name is only replaced by one of its own list.
GIVEN_NAMES = {kind: tuple(names.split()) for kind, names in {
    "female, Latin": (
        "Ada Adele Agnes Aisha Alejandra Alexandra Alice Alicia Alina Amanda Amelia Amy Ana "
        "Andrea Angela Anita Anja Anna Anne Annette Annie Antonia Astrid Barbara Beatrice "
        "Beatriz Bettina Betty Birgit Brenda Brigitte Camille Carla Carmen Carol Caroline "
        "Catherine Cecilia Charlotte Chiara Chloe Christina Christine Claire Clara Claudia "
        "Cristina Cynthia Daniela Deborah Debra Denise Diana Diane Donna Doris Dorothy Edith "
        "Eileen Elena Elisabeth Eliza Elizabeth Ella Ellen Emily Emma Erika Esther Eva Evelyn "
        "Fatima Fiona Florence Francesca Franziska Gabriela Gabriele Gloria Greta Hannah "
        "Heather Heidi Helen Helena Helga Ingrid Irene Isabel Isabella Isabelle Jacqueline Jana "
        "Jane Janet Janice Jennifer Jessica Joan Johanna Josephine Joyce Juana Judith Julia "
        "Julie Karen Karin Katharina Katherine Kathleen Katrin Kelly Kimberly Kristin Laura "
        "Lauren Lea Lena Leonie Linda Lisa Louise Lucia Lucy Luisa Madeleine Manon Margaret "
        "Margarita Maria Marie Marta Martha Martina Mary María Megan Melissa Mia Michelle "
        "Monica Monika Nadia Nancy Natalia Natalie Nicole Nina Nora Olga Olivia Pamela Patricia "
        "Paula Petra Pilar Priya Rachel Rebecca Renate Rita Rosa Ruth Sabine Samantha Sandra "
        "Sara Sarah Sharon Shirley Silvia Simone Sofia Sonia Sophia Sophie Stefanie Stephanie "
        "Susan Susanne Sylvie Tanja Teresa Theresa Ursula Valentina Valerie Vanessa Vera "
        "Veronica Victoria Virginia Wendy Yvonne Zoe "),
    "male, Latin": (
        "Aaron Abdul Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander "
        "Alfred Ali Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernard Bernd "
        "Brandon Brian Bruce Bruno Carl Carlos Charles Christoph Christophe Christopher Claude "
        "Craig Daniel David Dennis Diego Dieter Dirk Donald Douglas Eduardo Edward Emil Enrique "
        "Eric Erik Ernst Ethan Eugene Felix Fernando Florian Francesco Francisco Franz "
        "Frederick Friedrich Gary George Georg Gerald Gerhard Giovanni Giuseppe Gregory "
        "Guillaume Hans Harold Harry Hassan Heinrich Heinz Helmut Henri Henry Herbert Horst "
        "Hugo Ian Ibrahim Ivan Jacob Jacques James Jan Jason Javier Jean Jeffrey Jens Jeremy "
        "Jerry Joachim Joe John Jonas Jonathan Jorge Jose José Joseph Joshua Juan Julien Justin "
        "Jürgen Karl Keith Kenneth Kevin Klaus Larry Laurent Lawrence Leon Lars Louis Luca "
        "Lucas Luis Lukas Manfred Manuel Marc Marco Marcel Mario Mark Markus Martin Matthew "
        "Matthias Max Michael Michel Miguel Mohamed Mohammed Nathan Nicholas Nicolas Noah "
        "Oliver Olivier Oscar Pablo Pascal Patrick Paul Pedro Peter Philip Philippe Pierre "
        "Rafael Rainer Ralph Raymond Ricardo Richard Robert Roberto Roger Roland Ronald Rudolf "
        "Ryan Samuel Scott Sebastian Sergio Stefan Stephen Steven Sven Theodor Thomas Timothy "
        "Tobias Uwe Vincent Walter Werner William Wolfgang Xavier Yves "),
    "female, Cyrillic": (
        "Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья "
        "Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Ирина Карина Ксения Лариса Лидия "
        "Любовь Людмила Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса "
        "Светлана София Тамара Татьяна Ульяна Юлия Яна "),
    "male, Cyrillic": (
        "Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий "
        "Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Григорий Даниил "
        "Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Матвей "
        "Михаил Никита Николай Олег Павел Пётр Роман Сергей Станислав Степан Фёдор Юрий Ярослав "),
}.items()}
_GIVEN = {name: names for names in GIVEN_NAMES.values() for name in names}
#: Letters that stand in for each other in surnames, by case and script.
_SURNAME_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áàâãäåéèêëíìîïóòôõöøúùûüý", "çćčđğłńñňřśşšťźżž",
                    "аеиоу", "бвгдзклмнпрст", "ёыэюя", "жфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
_CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_HEXADECIMAL = ("0123456789abcdef", "0123456789ABCDEF")
_ROUNDS = 6

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"


def _any_of(words: list[str]) -> str:
    """A pattern of these words that tries every letter once, the longest word first."""
    tails: dict[str, list[str]] = {}
    for word in words:
        tails.setdefault(word[:1], []).append(word[1:])
    return "(?:" + "|".join(head + (_any_of(tails[head]) if head else "")
                            for head in sorted(tails, reverse=True)) + ")"


_UPPER = "[" + "".join(c for c in map(chr, range(0x530)) if c.isupper()) + "]"
#: A capitalised word, with hyphens and apostrophes inside, but without a possessive ending.
_WORD = rf"{_UPPER}(?:[^\W\d_]|['’-](?!s\b)(?=[^\W\d_]))+"
_PARTICLES = ("(?:(?:al|bin|da|de|del|della|den|der|di|dos|du|el|la|las|le|los|ten|ter|van|von|zu|zum"
              "|zur) )*")
_NAMES = _any_of(list(_GIVEN))
#: What stands before a name: a title, or the name of a field.
_BEFORE = (r"(?:\b(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra|Mme|Mlle)\.? |\b(?:Miss|Herrn?|Frau|Monsieur|Madame|Señora?"
           r"|Doña|Signora?|[Гг]осподин|[Гг]оспожа|[Гг]-н|[Гг]-жа) "
           r"|\b(?i:(?:(?:full|first|last|given|family)[ _]?|sur|vor|nach)?name|nombre|apellidos?|nom|prénom"
           r"|имя|фамилия)[\"']?\s?[:=]\s?[\"']?)")
ENTITIES = re.compile("|".join((
    r"(?P<email>(?:(?<![\w.+-])[\w.+-]+|(?<=\d)[A-Za-z][\w.+-]{0,63})@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})",
    r"(?P<phone>\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,5}(?!\.?\d)"
    r"|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
    r"|(?<![\w.+-])(?:\d{3}(?P<gap>[ .-])\d{3}(?P=gap)\d{4}|0\d(?:[ .-]?\d\d){4}"
    r"|\(?0\d{1,4}\)?[ /-]\d{3,4}[ -]?\d{3,5})(?![.-]?\w))",
    r"(?P<card>(?<![\d.])[2-6](?:[ -]?\d){12,18}(?![\d.]*\d))",
    rf"(?P<address>(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d))",
    r"(?P<access_key>\bAKIA[0-9A-Z]{16}\b)",
    r"(?P<secret>(?<![A-Za-z])(?i:password|passwd|secret|token|api[_-]?key)\s?[=:]\s?[\"']?"
    r"[^\s\"',;]{6,}[\"']?)",
    rf"(?P<titled>{_BEFORE}(?:(?:{_UPPER}\.|{_WORD}) ){{0,2}}{_PARTICLES}{_WORD})",
    rf"(?P<name>\b{_NAMES}(?:[ -]{_NAMES}\b)?(?: {_UPPER}\.)? {_PARTICLES}{_WORD})",
)))
#: Every entity holds one of these; texts without any are passed on unread.
_HINT = re.compile(rf"@|\d[\d. ()-]{{6}}|AKIA|(?i:passw|secret|token|api.?key)|\b{_NAMES}[ -]|{_BEFORE}")
_CAPITALISED = re.compile(rf"\b{_WORD}")


class Surrogates:
    """Keyed permutations; the same key gives the same surrogates everywhere."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def _number(self, *parts: object) -> int:
        text = "\x1f".join(map(str, parts)).encode("utf-8", "surrogatepass")
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=32).digest())

    def permute(self, digits: list[int], sizes: list[int], tweak: str) -> list[int]:
        """Another tuple with the same range at every place.

        A keyed Feistel network numbers all tuples; each is replaced by the next one. So no two share
        a surrogate, and none is its own unless it is the only one.
        """
        halves = [(digits[i::2], sizes[i::2]) for i in (0, 1)]
        values, spans = [], []
        for own, ranges in halves:
            value, span = 0, 1
            for d, size in zip(own, ranges):
                value, span = value * size + d, span * size
            values.append(value)
            spans.append(span)

        def turn_by(turn: int, sign: int) -> None:
            side = turn % 2
            shift = self._number(tweak, sizes, turn, values[1 - side])
            values[side] = (values[side] + sign * shift) % spans[side]

        for turn in range(_ROUNDS):
            turn_by(turn, 1)
        carry, values[0] = divmod(values[0] + 1, spans[0])
        values[1] = (values[1] + carry) % spans[1]
        for turn in reversed(range(_ROUNDS)):
            turn_by(turn, -1)
        out = [0] * len(digits)
        for i, (value, (_, ranges)) in enumerate(zip(values, halves)):
            for place in range(len(ranges) - 1, -1, -1):
                value, out[2 * place + i] = divmod(value, ranges[place])
        return out

    def text(self, original: str, tweak: str, classes: tuple[str, ...] = _CLASSES) -> str:
        """``original`` with each letter or digit replaced inside its own class."""
        where, digits, alphabets = [], [], []
        for i, char in enumerate(original):
            for alphabet in classes:
                if char in alphabet:
                    where.append(i)
                    digits.append(alphabet.index(char))
                    alphabets.append(alphabet)
        out = list(original)
        for i, d, alphabet in zip(where, self.permute(digits, list(map(len, alphabets)), tweak),
                                  alphabets):
            out[i] = alphabet[d]
        return "".join(out)

    def email(self, original: str) -> str:
        """Another mailbox; mailboxes of one domain share a domain, under a reserved ending."""
        local, domain = original.rsplit("@", 1)
        return (self.text(local, "mailbox " + domain.lower()) + "@"
                + self.text(domain.lower(), "domain") + ".example")

    def phone(self, original: str) -> str:
        """The country code stays, and so does the zero before an area code."""
        code = re.match(r"\+\d{1,3}(?=\D)|\(?0|", original).group()
        return code + self.text(original[len(code):], "phone " + code)

    def card(self, original: str) -> str:
        """The issuer's digit stays, and so does whether the check digit is right."""
        last = len(original) - 1
        body = original[0] + self.text(original[1:last], "card " + original[0])
        shift = (int(original[last]) - check_digit(original[:last])) % 10
        return body + str((check_digit(body) + shift) % 10)

    def address(self, original: str) -> str:
        parts = self.permute(list(map(int, original.split("."))), [256] * 4, "address")
        return ".".join(map(str, parts))

    def access_key(self, original: str) -> str:
        """The prefix that marks the kind of key stays."""
        return original[:4] + self.text(original[4:], "access key")

    def secret(self, original: str) -> str:
        """The field's name and the quotes stay, and a hexadecimal value stays one."""
        name, value, end = re.fullmatch(r"(\w+(?:-\w+)?\s?[=:]\s?[\"']?)(.*?)([\"']?)", original,
                                        re.S).groups()
        hexadecimal = next((a for a in _HEXADECIMAL if set(value) <= set(a)), None)
        return name + self.text(value, "secret", (hexadecimal,) if hexadecimal else _CLASSES) + end

    def name(self, original: str) -> str:
        """Given names before the last word become others of their list; particles stay."""
        before, space, surname = original.rpartition(" ")
        return "".join(map(self._given, re.split(r"([ -])", before))) + space + self.surname(surname)

    def _given(self, word: str) -> str:
        if word not in _GIVEN:
            return self.surname(word) if word[:1].isupper() else word
        names = _GIVEN[word]
        step = 1 + self._number("given", names[0]) % (len(names) - 1)
        return names[(names.index(word) + step) % len(names)]

    def surname(self, original: str) -> str:
        """The same for every member of a family, and where it stands alone."""
        return self.text(original, "surname", _SURNAME_LETTERS + tuple(
            x.upper() for x in _SURNAME_LETTERS))


def check_digit(digits: str) -> int:
    """The digit that makes a card number valid when it follows ``digits``."""
    total = 0
    for i, d in enumerate(int(c) for c in reversed(digits) if c.isdigit()):
        total += d if i % 2 else 2 * d - 9 * (d > 4)
    return -total % 10


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with its entities replaced, and each one's kind, original and surrogate."""
    found: list[tuple[str, str, str]] = []
    if not _HINT.search(text):
        return text, found
    pieces, position, surnames = [], 0, set()  # text between entities, and entities replaced
    for match in ENTITIES.finditer(text):
        kind, original, start = match.lastgroup, match.group(), match.start()
        if kind == "card" and int(original[-1]) != check_digit(original[:-1]):
            continue  # a long number, but no card
        if kind == "titled":
            start += re.match(_BEFORE, original).end()
            kind, original = "name", text[start:match.end()]
        if kind == "name":
            surnames.add(original.rsplit(" ", 1)[-1])
        pieces += [text[position:start], (kind, original, getattr(surrogates, kind)(original))]
        position = match.end()
    pieces.append(text[position:])
    # A surname that is also an ordinary word of the text is only replaced as part of a name.
    surnames -= {s for s in surnames if re.search(rf"\b{re.escape(s.lower())}\b", text)}

    def alone(match: re.Match) -> str:
        if match.group() not in surnames:
            return match.group()
        found.append(("name", match.group(), surrogates.surname(match.group())))
        return found[-1][2]

    for i, piece in enumerate(pieces):
        if isinstance(piece, tuple):
            found.append(piece)
            pieces[i] = piece[2]
        elif surnames:
            pieces[i] = _CAPITALISED.sub(alone, piece)
    return "".join(pieces), found


@lru_cache(maxsize=2)
def _surrogates(key: str) -> Surrogates:
    return Surrogates(key)


def replace_private_data(docs: DataFrame, key: str, text_column: str = "text",
                         count_column: str = "n_replaced") -> DataFrame:
    """``docs`` with surrogates in its text column, and the number of replacements per row.

    Other columns, null texts and texts without entities stay as they are; a column named like
    the count is replaced by it. ``key`` is a secret: whoever has it can undo the replacement.
    """

    @F.pandas_udf("text string, replaced int")
    @frees_memory
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            made = [(None, []) if t is None else replace_entities(t, _surrogates(key)) for t in texts]
            yield pd.DataFrame({"text": [t for t, _ in made], "replaced": [len(f) for _, f in made]})

    made = free_name(docs, "made")
    columns = [F.col(f"{made}.text").alias(c) if c == text_column else F.col(f"`{c}`")
               for c in docs.columns if c != count_column]
    return docs.withColumn(made, replaced(docs[text_column])).select(
        *columns, F.col(f"{made}.replaced").alias(count_column))


def surrogate_collisions(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Surrogates that two different originals of ``docs`` share, or that are themselves an
    original of another document: ``kind``, ``surrogate``, ``originals``. Empty when the
    replacement kept every entity distinct."""

    def entities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {row for text in batch["text"] if text
                    for row in replace_entities(text, _surrogates(key))[1]}
            yield pd.DataFrame(sorted(rows), columns=["kind", "original", "surrogate"])

    seen = docs.select(docs[text_column].alias("text")).mapInPandas(
        entities, "kind string, original string, surrogate string").distinct()
    values = seen.unionByName(seen.select("kind", "original", F.col("original").alias("surrogate")))
    return (values.groupBy("kind", "surrogate").agg(F.count_distinct("original").alias("originals"))
            .where("originals > 1"))
