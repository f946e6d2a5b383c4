"""What runs in Python workers.  All words are made up."""

import os
import weakref

from tabulon.llm import bpe, workers


def test_short_words_are_encoded_without_the_queue(monkeypatch):
    encoder = bpe.BytePairEncoder.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    words = [" sheaha", "Tionhaan", " èauaux", "aaaaaaa", "x", "\n\n\n", "=" * bpe.SHORT]
    queued = [" ".join(map(str, ids)) for ids in encoder.merge([w.encode() for w in words])]
    monkeypatch.setattr(encoder, "merge", None)
    encoder._learn(set(words))
    assert [encoder.known[w] for w in words] == queued


def test_memory_is_given_back_when_a_task_holds_nothing_any_more(monkeypatch):
    class Batch:
        pass

    seen, alive = [], []
    monkeypatch.setattr(workers, "give_back_memory", lambda: alive.append(seen[0]() is not None))

    @workers.freeing_memory
    def work(batches):
        for _ in batches:
            held = Batch()
            seen.append(weakref.ref(held))
            yield 1

    assert list(work(iter([0]))) == [1]
    assert alive == [False]
