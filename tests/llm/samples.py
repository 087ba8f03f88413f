"""Small corpora. All texts are made up for the tests, from syllables drawn at random."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er an ing ed on ha sh ly ou".split(),
    "de": "sch ei ung ü keit ach zu ß pf ie".split(),
    "ru": "ов ни ка ст ра ло ет жи ща мы".split(),
}


def generate_text(seed, n_words, lang="en"):
    """Generate sentences of synthetic words. Different seeds rarely share a word trigram."""
    rng = random.Random(f"{seed}/{lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_near_duplicate(text, seed, n_edits):
    """Return a near-duplicate of ``text`` with ``n_edits`` words replaced by unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def documents(spark, texts, partitions=3):
    """Build a DataFrame from texts (assigned ids from 0) or (id, text, lang, source) tuples."""
    rows = []
    for index, entry in enumerate(texts):
        entry = entry if isinstance(entry, tuple) else (index, entry)
        doc_id, text, lang, source = entry + ("en", "web")[len(entry) - 2 :]
        rows.append((doc_id, text, lang, source, None if text is None else len(text)))
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(partitions)


def make_edge_case_rows():
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows and ids."""
    return [
        (100, None),
        (101, ""),
        (102, " \n\t "),
        (103, "12 + 34 = 46!"),
        (None, generate_text("no id", 60)),
        (104, generate_text("no labels", 60), None, None),
        (105, generate_text("twice", 60)),
        (105, generate_text("twice", 60)),
        (106, generate_text("one of two", 60)),
        (106, generate_text("the other", 60)),
        (-(2**63), generate_text("long", 30_000)),
        (2**63 - 1, "Ünï😀\x00cödé " + generate_text("wide", 50, "ru")),
    ]


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    names = (
        "data row doc tag spans left size count key shard slot ids tokens queue score held_out"
        " digest vertex rows kept order component_id payload content record_id a b _block _salt"
    )
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in names.split()])


def collect_sorted_rows(df, *columns):
    """Collect the given columns as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def label_connected_components(ids, edges):
    """Map each id to the minimum id in its connected component, using label propagation."""
    labels = {vertex: vertex for vertex in ids}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
