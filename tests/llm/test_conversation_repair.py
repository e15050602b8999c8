import itertools
import random
import re
import time

from gridsurge.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def all_edits(turns):
    """Least (cost, initials) over every way to edit a few turns, with up to two insertions at each place."""
    choices = []
    for letter in turns:
        late = 3 if letter.isupper() else 0
        ways = [("D", 4, "")]
        if letter != "d":
            ways += [("K", late, letter.lower()), ("R", 3 + late, "u"), ("R", 3 + late, "a")]
        choices.append(ways)
    inserted = [("I" * n, 3 * n, "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    places = [inserted] + [p for ways in choices for p in (ways, inserted)]
    best = None
    for steps in itertools.product(*places):
        if re.fullmatch("(s?(ua)+)?", "".join(s[2] for s in steps)):
            found = sum(s[1] for s in steps), "".join(s[0] for s in steps)
            best = min(best or found, found)
    return best


def test_edits_equal_exhaustive_search():
    rng = random.Random(1)
    cases = ["", "s", "d", "a", "x", "ss", "ua", "au", "sua", "uas"] + [
        "".join(rng.choices("suaxSUAXd", k=3)) for _ in range(12)]
    for turns in cases:
        cost, edits = cheapest_edits(turns)
        assert (cost, "".join(e[0] for e in edits)) == all_edits(turns), turns


def test_time_grows_with_the_number_of_turns():
    rng = random.Random(2)
    turns = "".join(rng.choices("suaxSUAXd", k=20_000))
    began = time.process_time()
    cost, edits = cheapest_edits(turns)
    assert time.process_time() - began < 20
    assert cost > 0 and sum(e[0] != "I" for e in edits) == len(turns)


def test_repaired_turns(spark):
    # Made-up conversations with planted faults.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, 7, "assistant", "So."), (2, 8, "assistant", " \n"),
        (3, 0, "user", "One."), (3, 1, "user", "Two."), (3, 2, "assistant", "cut of"),
        (4, None, "system", "Be kind."), (4, None, None, None), (4, 1, "user", "And?\r\n"),
        (5, None, "tool", "x"), (None, 1, "user", "lost"),
    ]
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 6, None)], "conv_id long")
    frame = spark.createDataFrame([(*r, 9) for r in rows], SCHEMA + ", nth int")
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.turns]) for r in repair_conversations(frame, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", [("user", "Hi."), ("assistant", "Hello!")]),
        2: (3, 1, 1, 0, 2, 8, "KDKD", [("user", "Why?"), ("assistant", "So.")]),
        3: (0, 0, 0, 1, 1, 6, "KIKK", [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "cut of")]),
        4: (0, 1, 0, 0, 1, 7, "DKKI", [("system", "Be kind."), ("user", "And?\r\n"), ("assistant", "")]),
        5: (0, 0, 0, 1, 0, 4, "D", []),
        6: (0, 0, 0, 0, 0, 0, "", []),
    }
    assert repair_conversations(frame.limit(0), ids.limit(0)).count() == 0
