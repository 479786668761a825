"""Find secrets in texts: by their usual forms, and by how random they look.

Keys and passwords are random strings; what else is as long are identifiers and
words.  Two character models, one trained on each, tell them apart by which of
them makes a string likelier.
"""

from __future__ import annotations

import hashlib
import random as rng
import re
import string
import uuid
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The usual forms in the order in which they are listed: pattern, the group whose
# length counts, and its least length.
FORMS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"  # the kind of what only the models find
LONG = 16
STRING = rf"[A-Za-z0-9+/_=-]{{{LONG},}}"  # what is scored: long strings without spaces
WORD = r"[A-Za-z0-9+/_=-]{6,}"  # what ordinary strings are learnt from
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
EDGE = len(ALPHABET)  # stands before the first character
CODES = np.full(128, EDGE, np.int64)
CODES[[ord(c) for c in ALPHABET]] = np.arange(EDGE)
THRESHOLD = 0.5  # least log-likelihood ratio for each character; parts held-out keys from names and digests best


def usual_forms(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets in the usual forms, by start and kind."""
    found = []
    for kind, (pattern, group, least) in FORMS.items():
        flags = re.ASCII | (re.IGNORECASE if kind == "assign" else 0)
        found += [(*m.span(), kind) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return sorted(found, key=lambda x: (x[0], list(FORMS).index(x[2])))


def pairs(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one, or begins a string."""
    codes = CODES[np.frombuffer("\n".join(["", *strings]).encode("ascii"), np.uint8)]
    follows = codes[1:] != EDGE
    return np.bincount(codes[:-1][follows] * (EDGE + 1) + codes[1:][follows], minlength=(EDGE + 1) ** 2)


def _keys(draw: rng.Random) -> str:
    """Random strings as programs make them for keys and passwords."""
    signs = draw.choice([ALPHABET[:62], ALPHABET[:62], ALPHABET[:64], ALPHABET[:62] + "-_", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits])
    return "".join(draw.choices(signs, k=draw.randint(16, 64)))


# Words that names in programs are made of.
WORDS = """access add address array async base block buffer build byte cache call change check class client close code column command
config connection content context control count create current data date default delete device document element enable engine error event
execute factory field file filter format frame function group handler header height helper image index info input instance item java key
label language layer length level library line link list load local lock log main manager map max member memory message method min mode
model module name network node null number object offset option order output package page parameter parent parse path pattern point port
position process project property provider query queue random range read record reference remote remove render request resource response
result return root row rule sample schema script search section select send server service session set size source start state status
string style system table tag target task template test text thread time token tree type unit update user util value version view
width window worker write xml""".split()


def _name(draw: rng.Random) -> str:
    """A name in one of the usual spellings, or a path."""
    words = draw.choices(WORDS, k=draw.randint(3, 6))
    big = [w.capitalize() for w in words]
    made = draw.choice(["".join(big), words[0] + "".join(big[1:]), "_".join(words), "-".join(words), "_".join(words).upper(), "/" + "/".join(words)])
    return made + draw.choice(["", "", str(draw.randrange(100))])


# Strings that are as long as keys, but open to all: each kind is a labelled sample.
HARMLESS: dict[str, Callable[[rng.Random], str]] = {
    "name": _name,
    "identifier": lambda draw: str(uuid.UUID(int=draw.getrandbits(128))),
    "digest": lambda draw: f"{draw.getrandbits(160):040x}",
    "number": lambda draw: "-".join(str(draw.getrandbits(draw.choice([12, 30, 60]))) for _ in range(draw.randint(1, 3))),
    "date": lambda draw: f"{draw.randint(1990, 2040)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}T{draw.randrange(24):02}{draw.randrange(60):02}{draw.randrange(60):02}Z",
    "rule": lambda draw: draw.choice("-=_/+") * draw.randint(16, 80),
}


@cache
def made_samples(n: int = 4000) -> tuple[np.ndarray, list[np.ndarray]]:
    """The pairs of made random strings, and of each harmless kind."""
    draw = rng.Random(0)
    return pairs([_keys(draw) for _ in range(n)]), [pairs([make(draw) for _ in range(n)]) for make in HARMLESS.values()]


def log_ratios(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """By how much a step from one character to the next speaks for a random
    string: the difference of the two models' log-probabilities.

    The samples given are joined by made ones.  An ordinary step is one that some kind of
    ordinary strings makes, however rare that kind is, so each kind has an equal say.
    After a character that is rare in the samples, a model relies on how common the
    next one is.
    """
    def model(counts: np.ndarray) -> np.ndarray:
        table = counts.reshape(EDGE + 1, EDGE + 1)[:, :EDGE]
        common = (table.sum(0) + 0.5) / (table.sum() + 0.5 * EDGE)
        return (table + 5 * common) / (table.sum(1, keepdims=True) + 5)

    keys, harmless = made_samples()
    return np.log((model(random) + model(keys)) / 2) - np.log(sum(map(model, [ordinary, *harmless])) / (1 + len(harmless)))


def randomness(string: str, ratios: np.ndarray) -> float:
    """The log-likelihood ratio of a string for each of its characters."""
    codes = CODES[np.frombuffer(string.encode("ascii"), np.uint8)]
    return float(ratios[np.concatenate([[EDGE], codes[:-1]]), codes].mean())


def train(samples: DataFrame) -> np.ndarray:
    """The log-ratios learnt from labelled strings: columns string and random.

    Every row counts; each task sends on one table of character pairs for each
    label, so what reaches the driver is as large for any number of samples.
    Rows without a label, and strings that are missing or empty or hold other
    characters, are passed over.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, (EDGE + 1) ** 2), np.int64)
        for x in batches:
            x = x[x["string"].str.fullmatch(f"[{re.escape(ALPHABET)}]+", na=False)]
            for label in (0, 1):
                sums[label] += pairs(x.loc[x["random"] == bool(label), "string"].tolist())
        label, pair = sums.nonzero()
        yield pd.DataFrame({"label": label, "pair": pair, "n": sums[label, pair]})

    return _ratios(samples.select("string", "random").mapInPandas(count, "label bigint, pair bigint, n bigint"))


def train_on(docs: DataFrame) -> np.ndarray:
    """The log-ratios learnt from texts: values of secrets in the usual forms are
    random samples, all other strings of letters, digits and signs ordinary ones, but for
    long ones that look random to models of the made samples alone."""
    none = np.zeros((EDGE + 1) ** 2)
    first = log_ratios(none, none)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, (EDGE + 1) ** 2), np.int64)
        for x in batches:
            for text in x["text"].dropna():
                random, ordinary = _labelled(text)
                sums[0] += pairs([s for s in ordinary if len(s) < LONG or randomness(s, first) <= THRESHOLD])
                if random:
                    sums[1] += pairs(random)
        label, pair = sums.nonzero()
        yield pd.DataFrame({"label": label, "pair": pair, "n": sums[label, pair]})

    return _ratios(docs.select("text").mapInPandas(count, "label bigint, pair bigint, n bigint"))


def scan(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, n_random; spans,
    all secrets as kind:start:end; base_sha256, a digest of those in the usual
    forms.  Positions are in characters, the end exclusive.

    A long string that touches none of the usual forms is a secret if the models
    find it random enough.  A missing text has no secrets; repeated rows each get a
    row, and a text of any length is scanned whole.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            out = []
            for text in x["text"]:
                base = usual_forms(text or "")
                more = [(*m.span(), RANDOM) for m in re.finditer(STRING, text or "")
                        if randomness(m[0], ratios) > threshold and not any(a < m.end() and m.start() < b for a, b, _ in base)]
                kinds = [k for _, _, k in base]
                listed = lambda spans: ",".join(f"{k}:{a}:{b}" for a, b, k in spans)
                out.append((*map(kinds.count, FORMS), len(more), hashlib.sha256(listed(base).encode()).hexdigest(),
                            listed(sorted(base + more, key=lambda s: s[0]))))
            yield pd.concat([x[["doc_id"]], pd.DataFrame(out, index=x.index, columns=names)], axis=1)

    names = ["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"]
    return docs.select("doc_id", "text").mapInPandas(
        rows, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, n_random bigint, base_sha256 string, spans string")


def _labelled(text: str) -> tuple[list[str], list[str]]:
    """The secrets' values and the other strings of a text."""
    random, rest, at = [], [], 0
    for start, end, _ in usual_forms(text):
        if start >= at:
            random += re.findall(WORD, text[start:end])[-1:]
            rest.append(text[at:start])
            at = end
    return random, re.findall(WORD, " ".join([*rest, text[at:]]))


def _ratios(counts: DataFrame) -> np.ndarray:
    sums = np.zeros((2, (EDGE + 1) ** 2))
    for label, pair, n in counts.groupBy("label", "pair").agg(F.sum("n")).collect():
        sums[label, pair] = n
    return log_ratios(sums[1], sums[0])
