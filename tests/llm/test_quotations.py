import pytest

from cohortflow.llm.quotations import format_conversations, link_quotations
from cohortflow.session import create_local_dataframe
from tests.llm.corpora import prose, with_conflicting_columns

LONG_TEXT = prose(0, 50_000)

# Synthetic messages: (message ID, text, expected parent ID, expected text with quotes stripped).
THREAD = [
    ("early", "> Is the bridge open today?\nToo soon.", None, "Too soon."),
    (
        "ask",
        "Hello all. Is the bridge open today?",
        None,
        "Hello all. Is the bridge open today?",
    ),
    (
        "yes",
        "Ann wrote:\n\n> is the BRIDGE\n> open today\n\nUntil six.",
        "ask",
        "Until six.",
    ),
    (
        "nested",
        "Why six?\r\n> Until six.\r\n>> Is the bridge open today?",
        "yes",
        "Why six?",
    ),
    (
        "inline",
        "> Hello all.\nHi.\n> Is the bridge open today?\nNo.",
        "ask",
        "Hi.\nNo.",
    ),
    ("gap", "> A lost message.\n> > Why six?\nRoadworks.", "nested", "Roadworks."),
    ("thanks", "Thank you.", None, "Thank you."),
    ("again", "Thank you.", None, "Thank you."),
    ("welcome", "> Thank you.\nWelcome.", "again", "Welcome."),
    ("prose", "As Bo wrote:\n3 > 2", None, "As Bo wrote:\n3 > 2"),
    ("long", LONG_TEXT + ". The end of it.", None, LONG_TEXT + ". The end of it."),
    ("tail", "> The end of it.", "long", ""),
    ("null", None, None, ""),
    (None, "No id.", None, "No id."),
]


def make_emails_df(spark, rows):
    schema = "message_id string, sent_at long, role string, text string"
    return with_conflicting_columns(create_local_dataframe(spark, rows, schema))


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (message_id, sent_at, "user", text)
        for sent_at, (message_id, text, *_) in enumerate(THREAD)
    ]
    reply_chain = [
        (f"c{k:02}", None, None, f"> Step {k - 1}.\nStep {k}.") for k in range(21)
    ]
    return link_quotations(
        make_emails_df(spark, rows + rows[:3] + reply_chain)
    ).checkpoint()


def test_links_replies_to_parents_and_strips_quotes(turns):
    actual = (
        turns.filter("role = 'user'")
        .select("message_id", "parent_id", "text")
        .collect()
    )
    assert len(actual) == len(THREAD)
    assert set(actual) == {
        (message_id, parent_id, body) for message_id, _, parent_id, body in THREAD
    }


def test_first_reply_continues_conversation_and_second_starts_branch(turns):
    conversations = {
        row.message_ids[0]: row
        for row in format_conversations(turns, "%s: %s|").collect()
    }
    assert conversations["ask"].message_ids == ["ask", "yes", "nested", "gap"]
    assert (conversations["inline"].parent_id, conversations["inline"].n_turns) == (
        "ask",
        1,
    )
    assert conversations["again"].text == "user: Thank you.|user: Welcome.|"


def test_long_conversation_without_timestamps_is_ordered_by_id_and_split(turns):
    parts_df = format_conversations(
        turns.filter("role IS NULL"), turns_per_row=8
    ).orderBy("part")
    rows = parts_df.collect()
    assert [row.n_turns for row in rows] == [8, 8, 5]
    assert len({row.conversation_id for row in rows}) == 1
    expected = "".join(f"<|im_start|>unknown\nStep {k}.<|im_end|>\n" for k in range(21))
    assert "".join(row.text for row in rows) == expected


def test_empty_input(spark):
    assert (
        format_conversations(link_quotations(make_emails_df(spark, []))).collect() == []
    )
