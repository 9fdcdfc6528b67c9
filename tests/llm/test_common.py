from patentlens.llm.common import WordMemory


def test_long_words_are_computed_but_not_remembered():
    asked = []
    memory = WordMemory(lambda words: asked.extend(words) or [w.upper() for w in words], room=20)
    text = ["a", "漢" * 3000, "b", "漢" * 3000, "a"]
    for _ in range(2):
        assert memory.values(text) == [w.upper() for w in text]
    assert asked == ["a", "漢" * 3000, "b", "漢" * 3000]
    memory.values([f"w{i}" for i in range(500)])
    for i in range(500):
        memory.values([f"v{i}"])
    assert all(len(w) <= 64 for w in (*memory.recent, *memory.older)) and len(memory.recent) <= 10
