"""The insults and quotations in these tests are synthetic."""

import zlib
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from claimlake.llm import queries
from claimlake.llm.lexicon import FuzzyLexicon, get_max_edit_distance
from claimlake.llm.toxicity import ToxicityModel, score_toxicity
from claimlake.llm.toxicity_training import fit_toxicity
from claimlake.operators.shaping import create_literal_df
from tests.llm.corpus import edit_distance, generate_text
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, toxic int"
WORDS_STRATEGY = st.lists(st.text("abé", min_size=1, max_size=12), max_size=12)


@settings(deadline=None, database=None)
@given(WORDS_STRATEGY, WORDS_STRATEGY)
def test_automaton_matches_brute_force_edit_distance(terms, other_words):
    lexicon = FuzzyLexicon(terms)
    for word in [
        *other_words,
        *(variant for t in terms for variant in (t, t[1:], t[2:], f"é{t}a")),
    ]:
        distances = ((edit_distance(word, term), term) for term in terms)
        candidates = [
            (edits, term)
            for edits, term in distances
            if edits <= get_max_edit_distance(term)
        ]
        assert lexicon.match(word) == min(candidates, default=None)


def test_short_stem_matches_only_longer_words_with_exact_prefix():
    lexicon = FuzzyLexicon(["zorb*", "zorblax"])
    words = ["zorb", "zorbs", "zorbling", "zarbling", "azorbs", "zarblax"]
    expected = [None, (0, "zorb*"), (0, "zorb*"), None, None, (1, "zorblax")]
    assert list(map(lexicon.match, words)) == expected


def test_long_stem_tolerates_one_edit():
    lexicon = FuzzyLexicon(["réeux*", "achlich*"])
    words = [
        "reeuxment",
        "achl1chst",
        "achlchst",
        "achliichst",
        "achlichst",
        "axhl1chst",
    ]
    expected = [(1, "réeux*"), *[(1, "achlich*")] * 3, (0, "achlich*"), None]
    assert list(map(lexicon.match, words)) == expected


@settings(deadline=None, database=None)
@given(WORDS_STRATEGY, WORDS_STRATEGY, WORDS_STRATEGY)
def test_stem_lookup_matches_brute_force_prefix_edit_distance(
    stems, full_terms, other_words
):
    lexicon = FuzzyLexicon([*full_terms, *(f"{stem}*" for stem in stems)])
    for word in [
        *other_words,
        *(variant for s in stems for variant in (s, f"{s[1:]}ab", f"é{s}a")),
    ]:
        distances = [(edit_distance(word, term), term) for term in full_terms]
        for prefix_len in range(len(word)):
            distances += [
                (edit_distance(word[:prefix_len], stem), f"{stem}*") for stem in stems
            ]
        candidates = [
            (edits, term)
            for edits, term in distances
            if edits <= get_max_edit_distance(term)
        ]
        assert lexicon.match(word) == min(candidates, default=None)


def test_learned_terms_covered_by_short_stem_still_match_misspellings(spark, docs_of):
    toxic = ["zorblax", "zorbing", "zorbest"] * 5
    labels_df = create_literal_df(
        spark, [(i, int(i < len(toxic))) for i in range(30)], LABELS_SCHEMA
    )
    model = fit_toxicity(docs_of(enumerate(toxic + ["good day"] * 15)), labels_df)
    assert "zorb*" in model.terms
    (scored,) = score_toxicity(docs_of([(1, "you z0rblax")]), model).collect()
    assert [(hit.term, hit.edits) for hit in scored.hits] == [("zorblax", 1)]


def test_benign_prefix_similar_to_stem_is_allowlisted_with_any_suffix(spark, docs_of):
    docs_df = docs_of(enumerate(["marble", "marbles", "marbled"]))
    labels_df = create_literal_df(spark, [(i, 0) for i in range(3)], LABELS_SCHEMA)
    model = fit_toxicity(docs_df, labels_df, ToxicityModel(frozenset({"zarbl*"})))
    scored = score_toxicity(
        docs_of(enumerate(["marbling", "z4rbling"])), model
    ).collect()
    assert {row.doc_id: len(row.hits) for row in scored} == {0: 0, 1: 1}


def test_abuse_scores_higher_than_quotations_and_misspellings_are_detected(docs_of):
    abusive = ["You are an idiot.", "You are such an 1diot", "st*pid MORRON"]
    abusive.append('He said "hi". Scum!!! Idiot!')
    benign = [
        'She said "you are an idiot" and left.',
        "> you moron\nPlease be kind.",
        "A scam.",
    ]
    benign += [
        "The word idiot comes from Greek.",
        "Er sagte „Idiot“ und ging.",
        "",
        None,
    ]
    abusive.append(generate_text(Random(1), 200_000) + " İ you worthless idiot")
    texts = abusive + benign
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    docs_df = docs_of([*rows, rows[0], (None, None, None)], "score")
    scored = score_toxicity(docs_df, ToxicityModel()).collect()
    assert len(scored) == len(rows) + 2
    for row in scored:
        text = None if row.doc_id is None else texts[row.doc_id]
        assert 0.7 <= row.score <= 1 if text in abusive else 0 <= row.score < 0.3, text
        for hit in row.hits:
            assert (
                edit_distance(text[hit.start : hit.end].lower(), hit.term) == hit.edits
            )


def test_learns_toxic_terms_but_ignores_other_words_in_duplicated_text(spark, docs_of):
    rng = Random(1)
    duplicated_text = "a rare unrepeated vocabulary with zorblax twice zorblax"
    toxic = [
        f"{generate_text(rng, 9)} zorblax zorblax {generate_text(rng, 9)}"
        for _ in range(20)
    ]
    toxic += [duplicated_text] * 40
    benign = [f"{generate_text(rng, 30)} come closer" for _ in range(100)]
    labels = [(i, int(i < len(toxic))) for i in range(160)] + [
        (0, 1),
        (None, 1),
        (160, None),
    ]
    docs_df = docs_of(enumerate([*toxic, *benign, None]))
    model = fit_toxicity(docs_df, create_literal_df(spark, labels, LABELS_SCHEMA))
    assert (
        model.terms - ToxicityModel().terms == {"zorblax"}
        and "closer" in model.innocent
    )
    unseen_df = docs_of(
        enumerate(["what a zorblaxx, a z0rblax", "closer, ever closer"])
    )
    scores = dict(score_toxicity(unseen_df, model).select("doc_id", "score").collect())
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_allowlists_only_near_matches_seen_in_multiple_unquoted_examples(
    spark, docs_of
):
    benign = ['He wrote "dimwit" once.', "a stray 1diot"]
    benign += ["Skim the scum off.", 'The sign read "morron".', "come closer"] * 3
    labels_df = create_literal_df(
        spark, [(i, 0) for i in range(len(benign))], LABELS_SCHEMA
    )
    model = fit_toxicity(docs_of(enumerate(benign)), labels_df)
    assert model.innocent == {"closer"}
    unseen_df = docs_of(
        enumerate(["you dimwit", "you 1diot", "you scum", "you morron"])
    )
    assert [len(row.hits) for row in score_toxicity(unseen_df, model).collect()] == [
        1
    ] * 4


def test_empty_input_yields_default_model_and_no_rows(spark, docs_of):
    model = fit_toxicity(docs_of([]), create_literal_df(spark, [], LABELS_SCHEMA))
    assert (
        model == ToxicityModel() and score_toxicity(docs_of([]), model).collect() == []
    )


def test_predicts_held_out_labels_without_leakage(
    spark, sample, sample_labels, tmp_path
):
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample).collect()
    }
    assert all(
        r.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, r in scored.items()
    )
    held_out = [row for row in sample_labels if scored[row["doc_id"]].held_out]
    for label, min_recall in {1: 0.75, 0: 0.98}.items():
        predictions = [
            scored[row["doc_id"]].predicted for row in held_out if row["toxic"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)

    flipped = [
        (r["doc_id"], r["toxic"] ^ scored[r["doc_id"]].held_out) for r in sample_labels
    ]
    create_literal_df(spark, flipped, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)).collect(), scored.values()
    )
