"""Several templates in one leaf, and templates whose leading words vary. All lines are made up for the tests."""

from tests.llm.test_operators import WORDS, documents, prose
from tidewire.llm.line_templates import drop_recurring_lines


def texts_left(spark, lines):
    """The lines that stay in texts of otherwise different prose, by place."""
    bodies = [prose(2000 + i, 50) for i in range(len(lines))]
    done = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, [f"{b}\n{line}" for b, line in zip(bodies, lines)])).collect()}
    assert all(done[i].startswith(b) for i, b in enumerate(bodies))
    return [i for i in range(len(lines)) if done[i] != bodies[i]]


def test_a_leaf_holds_several_templates(spark):
    first = [f"Posted here by {name} under the usual terms of our old club" for name in WORDS[:7]]
    second = [f"Posted here by {name} because nobody else wanted to write something today" for name in WORDS[10:15]]
    assert len({len(line.split()) for line in first + second}) == 1
    single = ["Posted here by accident while two small dogs were looking for water"]
    assert texts_left(spark, first + second + single) == [12]


def test_a_leading_word_may_vary_in_longer_lines(spark):
    longer = [f"{name} wrote this column for the made up evening paper" for name in WORDS[:6]]
    short = [f"{name} went to the cinema" for name in WORDS[:6]]
    assert texts_left(spark, longer + short) == list(range(6, 12))
