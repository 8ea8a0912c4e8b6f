import os
import random
from collections import defaultdict

import corpus_pipeline
from tokenizers import Tokenizer


def test_packed_mix_holds_each_clean_document_whole(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(5000)]
    texts = {i: " ".join(rng.sample(words, 60 + 40 * i)) + "." for i in range(30)}
    texts |= {50: texts[3], 51: texts[4] + "\nOne more line that is new.", 60: "Too short.", 61: "again " * 300, 62: None}
    shared = " ".join(rng.sample(words, 12))
    texts[20], texts[21] = f"{shared}\n{texts[20]}", f"{texts[21]}\n{shared}"
    spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    kept = {i: texts[i] for i in range(30)} | {51: "\nOne more line that is new."[1:]}
    kept[21] = kept[21].removesuffix("\n" + shared)  # the first place keeps a repeated line
    lengths, filled = defaultdict(int), defaultdict(list)
    for r in packed:
        lengths[r["doc_id"]] += r["length"]
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, length in lengths.items():
        assert length in (n * (len(tokenizer.encode(kept[doc_id]).ids) + 1) for n in (1, 2))
    assert set(range(30)) - set(lengths) <= {i for i in range(30) if i % 2}  # only the lighter source is thinned out
    assert lengths.keys() <= kept.keys()
    for places in filled.values():
        ends = [0, *(start + length for start, length in sorted(places))]
        assert [start for start, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
