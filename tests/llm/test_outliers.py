import random
import re

import numpy as np

from starlens.llm import outliers

from .helpers import ODD, documents

WORD = r"[^\x20\x09-\x0D]+"


def plain_statistics(text):
    words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
    spans = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, s in enumerate(spans) if spans.count(s) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_statistics_match_a_plain_count():
    draw = random.Random(5)
    texts = [None, "", "a", " \v\f\r\n", "é b\n é b", *(t for _, t, *_ in ODD[:-1])]
    texts += ["".join(draw.choice(["a ", "b ", "a\n", "#x ", "é|\t"]) for _ in range(draw.randrange(80))) for _ in range(200)]
    for text in texts:
        assert outliers.text_statistics(text)[:5] == plain_statistics(text), text


def made_up_texts():
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9)))
    usual = [(i, ". ".join(" ".join(word() for _ in range(10)) for _ in range(8)), "en", "a") for i in range(300)]
    junk = [(1000 + i, " ".join(word() + "###" for _ in range(60)), "en", "a") for i in range(60)]
    return usual, junk


def test_rejects_outliers_and_keeps_the_usual(spark):
    usual, junk = made_up_texts()
    kept = {r.doc_id: r.kept for r in outliers.verdicts(documents(spark, usual + junk)).collect()}
    assert sum(kept[i] for i, *_ in usual) >= 299
    assert not any(kept[i] for i, *_ in junk)


def test_small_groups_are_judged_together(spark):
    usual, junk = made_up_texts()
    rows = [(i, t, "en", f"s{i % 40}") for i, t, *_ in usual + junk]
    kept = {r.doc_id: r.kept for r in outliers.verdicts(documents(spark, rows)).collect()}
    assert sum(kept[i] for i, *_ in usual) >= 299 and not any(kept[i] for i, *_ in junk)


def test_odd_rows(spark):
    docs = documents(spark, ODD + [(8, "these twenty words " * 2 + " ".join(map(str, range(20))), None, None)])
    found = outliers.verdicts(docs).collect()
    assert len(found) == len(ODD) + 1
    assert [r.doc_id for r in found if r.kept] == [8]
    assert outliers.keep_usual(docs).columns == docs.columns
    assert [r.doc_id for r in outliers.keep_usual(docs).collect()] == [8]
    assert outliers.verdicts(docs.limit(0)).count() == 0


def least_determinant(v, share, starts=40):
    """The smallest scatter of a share of the vectors, from many random starts: its
    logarithmic determinant, and the distances under it."""
    draw, size, best = np.random.default_rng(0), v.shape[1], None
    shrink = share / outliers._chi2_below(outliers._chi2(share, size), size + 2)
    for _ in range(starts):
        inside, last = draw.choice(len(v), size + 2, replace=False), np.inf
        while True:
            scatter = shrink * np.cov(v[inside].T, bias=True) + outliers.FLOOR ** 2 * np.eye(size)
            away = v - v[inside].mean(0)
            far = np.einsum("ij,jk,ik->i", away, np.linalg.inv(scatter), away)
            now = np.linalg.slogdet(scatter)[1]
            if len(inside) > size + 2:
                if now > last - 1e-9:
                    break
                last = now
            inside = np.argsort(far)[:int(np.ceil(share * len(v)))]
        if best is None or now < best[0]:
            best = now, np.sqrt(far)
    return best


def test_estimates_have_the_least_determinant(spark):
    draw, wanted, rows = np.random.default_rng(3), {}, []
    for name, junk, shift in (("clean", 0, 0), ("few", 40, 4), ("many", 90, 3)):
        mixing = draw.normal(size=(outliers.SIZE, outliers.SIZE)) * 0.3
        v = draw.normal(size=(400, outliers.SIZE)) @ mixing + 1
        v[:junk] = draw.normal(size=(junk, outliers.SIZE)) * 0.05 + 1 + shift * draw.choice([-1, 1], outliers.SIZE)
        wanted[name] = v, least_determinant(v, 0.75)
        rows += [(name, x.tolist()) for x in v]
    found = outliers.estimates(spark.createDataFrame(rows, "stratum string, v array<double>"), 0.75).collect()
    assert len(found) == 3
    for r in found:
        v, (least, far) = wanted[r.stratum]
        assert r.logdet < least + 0.3
        own = np.sqrt((((v - np.array(r.center)) @ np.array(r.whiten).reshape(outliers.SIZE, -1).T) ** 2).sum(1))
        assert np.corrcoef(own, far)[0, 1] > 0.98
