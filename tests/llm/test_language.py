import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    collect_by_doc_id,
    generate_text,
    make_texts_df,
)
from tripmart.llm.language import (
    SpectrumKernel,
    identify_language,
    filter_by_language_confidence,
    train_language_model,
)
from tripmart.llm.queries import language_predictions, read_documents


@pytest.fixture(scope="module")
def model(spark):
    """Train on an imbalanced corpus: one language is rare, half of another is one repeated text."""
    rng = random.Random(1)
    langs = ["north"] * 150 + ["south"] * 60 + ["east"] * 6
    rows = [
        (0, generate_text(rng, rng.randint(3, 90), lang), lang, None) for lang in langs
    ]
    edge_cases = [
        (1, None, "void", None),
        (2, "123", "digits", None),
        (3, "no label", None, None),
    ]
    docs = make_documents_df(spark, rows + rows[:1] * 150 + edge_cases)
    return train_language_model(docs, max_examples=120, landmarks=12)


def test_kernel_counts_shared_distinct_ngrams():
    def extract_ngrams(text):
        data = (text or "").lower().encode()
        return {data[i : i + n] for n in (1, 2, 3, 4) for i in range(len(data) - n + 1)}

    landmarks = ["Banana band", "añob", "x"]
    texts = ["bANANA", "a", "año 😀", "", None] * 9
    expected = [
        [
            len(a & b) / max(1, len(a) * len(b)) ** 0.5
            for b in map(extract_ngrams, landmarks)
        ]
        for a in map(extract_ngrams, texts)
    ]
    np.testing.assert_allclose(
        SpectrumKernel(pa.array(landmarks))(pa.array(texts)), expected
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    langs = list(SYLLABLES) * 15
    docs = make_texts_df(
        spark, [generate_text(rng, rng.randint(4, 300), lang) for lang in langs]
    )
    assert sorted(model.languages) == sorted(SYLLABLES)
    assert collect_by_doc_id(identify_language(docs, model), "lang_pred") == langs


def test_long_text_is_not_truncated(spark, model):
    text = "12 " * 200_000 + generate_text(random.Random(3), 200, "south")
    assert collect_by_doc_id(
        identify_language(make_texts_df(spark, [text]), model), "lang_pred"
    ) == ["south"]


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    docs = make_texts_df(
        spark, [None, "", "12 + 3!", "ภาษาไทยง่าย", generate_text(random.Random(4), 5)]
    )
    assert (
        collect_by_doc_id(identify_language(docs, model), "lang_pred", "score")[:3]
        == [("und", 0.0)] * 3
    )
    assert collect_by_doc_id(filter_by_language_confidence(docs, model), "doc_id") == [
        4
    ]


def test_rejects_unknown_languages_in_known_script(spark, larger_dir):
    # The sentences and the code snippet are synthetic test data.
    unknown_lang_texts = [
        "Il treno parte ogni mattina dalla stazione centrale e attraversa le colline prima di "
        "arrivare al mare. Molti viaggiatori leggono il giornale o parlano del tempo.",
        "Juna lähtee joka aamu päärautatieasemalta ja kulkee metsien halki ennen kuin se saapuu "
        "merelle. Monet matkustajat lukevat sanomalehteä.",
        "Tren her sabah merkez istasyonundan kalkar ve denize varmadan önce tepelerden geçer. "
        "Birçok yolcu gazete okurken diğerleri pencereden dışarı bakar.",
        "int main(int argc, char **argv) { for (int i = 0; i < argc; i++) puts(argv[i]); }",
    ]
    known_lang_texts = [
        "Die tz.",
        "The train leaves the station in the morning and reaches the sea.",
    ]
    model = train_language_model(read_documents(spark, larger_dir))
    docs = make_texts_df(spark, unknown_lang_texts + known_lang_texts)
    assert (
        collect_by_doc_id(filter_by_language_confidence(docs, model), "text")
        == known_lang_texts
    )


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = make_documents_df(
        spark, [(1, "some words", None, None), (2, "12", "north", None)]
    )
    model = train_language_model(docs)
    assert collect_by_doc_id(identify_language(docs, model), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_by_doc_id(filter_by_language_confidence(docs, model), "doc_id") == [
        1
    ]


def test_held_out_accuracy(spark, larger_dir):
    held_out_df = language_predictions(spark, larger_dir).filter("held_out")
    labeled_df = held_out_df.join(read_documents(spark, larger_dir), "doc_id")
    assert labeled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.96
