"""Languages in many scripts, and samples of unequal size. All words are made up."""

import numpy as np

from paylake.llm.language import detect_languages

SCRIPTS = {
    "latin": "abcdefghijklmnopqrstuvwxyz", "greek": "αβγδεζηθικλμνξοπρστυφχψω", "cyrillic": "абвгдежзийклмнопрстуфхцчшщ",
    "kana": "あいうえおかきくけこさしすせそたちつてと", "thai": "กขคงจฉชซญดตถทนบปผพภม", "arabic": "ابتثجحخدذرزسشصضطظعغ",
    "han": "".join(map(chr, range(0x4E00, 0x4E00 + 1500))),
}


def made_text(letters: str, language: int, seed: int, size: int) -> str:
    """Words of one made-up language: each has its own small stock of syllables."""
    stock = np.random.default_rng(language)
    words = ["".join(stock.choice(list(letters), stock.integers(2, 7))) for _ in range(150)]
    return " ".join(np.random.default_rng(seed).choice(words, size))


def test_scripts_and_small_samples(spark):
    kinds = [*SCRIPTS.items(), ("other latin", SCRIPTS["latin"]), ("small latin", SCRIPTS["latin"])]
    samples = {name: made_text(letters, k, 1, 400 if name == "small latin" else 4000) for k, (name, letters) in enumerate(kinds)}
    texts = [(name, made_text(letters, k, 100 + n, 15)) for k, (name, letters) in enumerate(kinds) for n in range(20)]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.lang_pred for row in detect_languages(docs, samples).collect()}
    assert sum(found[k] == name for k, (name, _) in enumerate(texts)) >= 0.98 * len(texts)
