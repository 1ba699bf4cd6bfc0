import re
from random import Random

from linewise.llm import similar_sets
from linewise.llm.similar_sets import link_similar, one_per_component


def shingles(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def expected(rows):
    """Brute force over all pairs."""
    sets = [shingles(text) for _, text in rows]
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                part = [part[j] if p == part[i] else p for p in part]
    keys = lambda i: [rows[j][0] for j, p in enumerate(part) if p == part[i] and rows[j][0] is not None]
    return sorted(((k, len(sets[i]), min(keys(i), default=None)) for i, (k, _) in enumerate(rows)), key=str)


def found(df):
    return sorted(((r["doc_id"], r["n_shingles"], r["component"]) for r in df.collect()), key=str)


def copies(seed, n):
    random = Random(seed)
    vocabulary = ["the", "of", "Été", "WORD"] + [f"w{i}" for i in range(300)]
    base = [[random.choice(vocabulary) for _ in range(size)] for size in (7, 40, 90, 90, 600)]
    rows = [(None, None), (900, ""), (901, "\t \n"), (902, "one two"), (903, "One\ntwo"), (904, "one two three"), (None, "one two")]
    for i in range(n):
        words = list(random.choice(base))
        for _ in range(random.randrange(len(words) // 12 + 2)):
            words[random.randrange(len(words))] = random.choice(vocabulary)
        rows.append((n - i, " ".join(words)))
    return rows


def test_components_match_a_brute_force_join(spark):
    rows = copies(1, 150)
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, component int").repartition(4)
    assert found(link_similar(docs)) == expected(rows)


def test_large_cells_and_families_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "CELL_BLOCK", 10)
    monkeypatch.setattr(similar_sets, "FAMILY_BLOCK", 6)
    rows = copies(2, 80)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(link_similar(docs)) == expected(rows)


def test_one_text_of_each_component_stays(spark, mid_root):
    docs = spark.read.parquet(f"{mid_root}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    components = found(link_similar(docs))
    assert len(components) == len(rows)
    kept = one_per_component(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {c for _, _, c in components}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert link_similar(docs).collect() == [] and one_per_component(docs).collect() == []
