import random
import re
import textwrap

from bioscope.llm import licenses
from tests.llm.rows import ODD_TEXTS, documents


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        parts = phrase.split()
        found = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
        starts += found
        labels |= {label} if found else set()
    sets = set()
    for label, span, wanted in licenses.template_words():
        for i in range(max(1, len(words) - span + 1)):
            own = set(words[i:i + span])
            if len(own & wanted) >= licenses.CONTAINMENT * len(wanted) - 1e-9 and own & licenses.DECIDING == wanted & licenses.DECIDING:
                sets.add(label)
    return len(words), sorted(starts), sorted(labels), sorted(labels | sets)


def test_phrases_and_notices_match_brute_force(spark):
    notices = [text for _, text in licenses.TEMPLATES]
    pick = random.Random(2)
    shuffled = [" ".join(pick.sample(n.split(), len(n.split())) + pick.choices(n.split(), k=5)) for n in notices]
    texts = [*ODD_TEXTS[:12], *notices, *shuffled, "\n".join(notices), " or ".join(notices[::-1]), *[" ".join(n.split()[k:]) for n in notices for k in (1, 3, 6)], "intro\n" + "\n".join(notices[:4]),
             "MIT-License mit license MIT  Licenses xmit license", "cc by cc by-sa", "GNU\nGeneral (Public) License", "emit license, the apachelicense"]
    got = {r.doc_id: r for r in licenses.noticed(documents(spark, texts, clashing=True), ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, sorted(r.places), r.phrase_labels, r.labels) == brute_force(text), repr(text)
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert licenses.noticed(documents(spark, ["x"]).limit(0), ["doc_id"]).count() == 0


def test_wrapped_notices_get_their_labels(spark):
    # Made-up source files: every notice is wrapped as a comment, at any distance from the start.
    cases = [(label, notice, before, width) for label, notice in licenses.TEMPLATES for before in (0, 20, 33, 50, 71) for width in (30, 72)]
    texts = ["filler " * before + "\n" + textwrap.fill(notice, width, initial_indent=" * ", subsequent_indent=" * ") + "\n" + "code " * 90
             for _, notice, before, width in cases]
    got = {r.doc_id: r for r in licenses.noticed(documents(spark, texts), ["doc_id"]).collect()}
    for i, (label, notice, before, width) in enumerate(cases):
        assert label in got[i].labels and got[i].score == 1, (label, before, width)


def test_each_notice_gets_only_its_own_label(spark):
    # Made up: notices on one long line, on short lines, and their words scattered over a long line.
    cases = [(label, lay(notice)) for label, notice in licenses.TEMPLATES for lay in (
        lambda n: "word " * 300 + n + " word" * 300, lambda n: "word\n" * 30 + textwrap.fill(n, 20) + "\nword" * 30)]
    scattered = [" ".join(f"{w} {'filler ' * 30}" for w in notice.split()) for _, notice in licenses.TEMPLATES]
    got = {r.doc_id: r.labels for r in licenses.noticed(documents(spark, [text for _, text in cases] + scattered), ["doc_id"]).collect()}
    for i, (label, text) in enumerate(cases):
        assert got[i] == [label], text
    assert all(got[len(cases) + i] == [] for i in range(len(scattered)))
