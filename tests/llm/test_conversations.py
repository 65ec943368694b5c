import heapq
import random

from weblens.llm.conversation_repair import cheapest_edits, repair_conversations

SOUND_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def uniform_cost_edits(roles, marks):
    """The same answer by trying all edits in order of cost and letters."""
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, before = heapq.heappop(waiting)
        if i == len(roles) and before in ("", "a"):
            return cost, letters
        if (i, before) in done:
            continue
        done.add((i, before))
        role = SOUND_NEXT[before]
        heapq.heappush(waiting, (cost + 3, letters + "I", i, role))
        if i < len(roles):
            heapq.heappush(waiting, (cost + 4, letters + "D", i + 1, before))
            if marks[i] != "x":
                broken = 3 * (marks[i] == "t")
                if roles[i] == role or (before == "" and roles[i] == "s"):
                    heapq.heappush(waiting, (cost + broken, letters + "K", i + 1, roles[i]))
                heapq.heappush(waiting, (cost + 3 + broken, letters + "R", i + 1, role))


def test_edits_equal_those_of_a_uniform_cost_search():
    rnd = random.Random(3)
    for _ in range(4000):
        length = rnd.randint(0, 11)
        roles = "".join(rnd.choice("uuuaaas ") for _ in range(length))
        marks = "".join(rnd.choice("---tx") for _ in range(length))
        assert cheapest_edits(roles, marks) == uniform_cost_edits(roles, marks)


def test_repair_of_made_up_conversations(spark):
    """Conversations invented for this test."""
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "Two"), (2, None, "assistant", None),
        (3, 5, "tool", "Unknown role."), (3, None, None, "No role."),
        (4, 0, "user", " \n"), (None, 0, "user", "Of no conversation."),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS audit")
    found = {r["conv_id"]: r for r in repair_conversations(messages).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert (found[1]["cost"], found[1]["audit"], found[1]["illegal"]) == (0, "KKK", 0)
    # Blank and repeated messages go; the last one breaks off but stays.
    assert (found[2]["gaps"], found[2]["blank"], found[2]["duplicate"], found[2]["truncated"]) == (2, 1, 1, 1)
    assert (found[2]["cost"], found[2]["audit"]) == (11, "DKDK")
    assert [tuple(m) for m in found[2]["repaired"]] == [("user", "One."), ("assistant", "Two")]
    assert (found[3]["cost"], found[3]["audit"]) == (6, "RR")
    assert [m["role"] for m in found[3]["repaired"]] == ["user", "assistant"]
    assert (found[4]["cost"], found[4]["repaired"]) == (4, [])
    assert repair_conversations(messages.limit(0)).count() == 0


def test_very_long_conversation(spark):
    """A made-up conversation with every tenth message said by the wrong side."""
    rows = [(7, i, "user" if i % 2 == 0 or i % 10 == 5 else "assistant", f"Message {i}.") for i in range(3000)]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert (found[0]["cost"], len(found[0]["repaired"])) == (900, 3000)
