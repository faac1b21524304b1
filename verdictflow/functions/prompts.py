"""Prompt construction as column expressions.

Plain (base) models get one completion prompt; instruct and harmony models
get two chat messages, rendered into their chat format by a declared
template. The instruction text is one value shared by every prompt, so it
is a literal the optimizer folds into the projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdictflow.config import TAGS
from verdictflow.functions.text import normalize_text

# The rubric the models are asked to apply. The tag names are the ones the
# scorer counts, so a model that follows the prompt can score true positives.
INSTRUCTIONS = f"""You review the "about me" text of a job seeker's profile and decide whether it is fit to show employers.

Rate the text "bad" if any of these is true, otherwise "good":

1. {TAGS[0]}: it reveals personal details that could bias an employer, such as a street address or PO box, email address, phone number, age or birth year, gender, relationship or parental status, government or student identifiers, tax file number, finances, bank details, security clearance, or caring duties. A city or suburb, years of experience and hobbies are fine.
2. {TAGS[1]}: it reveals sensitive information such as ethnic origin or visa status, political views, religion or union membership, sexual orientation, a criminal record, or health conditions. A clean record or a police check is fine.
3. {TAGS[2]}: it contains abusive, discriminatory, violent or sexual language.
4. {TAGS[3]}: it is hard to understand, or has spelling, grammar or capitalisation errors, such as capitalised industry names in the middle of a sentence. Dot points and US spelling are fine.

Reply with one JSON object and nothing else, no markdown and no text around it:
{{"quality": "good" or "bad", "reasoning": "one sentence on why the text is bad; empty when good", "tags": [the names above that apply], "improvement_points": [up to three short, actionable suggestions; empty when good]}}"""

USER_PREFIX = "About me:\n"
PLAIN_SUFFIX = "\n\nAnalysis:"


def plain_prompt(text, instructions: str = INSTRUCTIONS) -> Column:
    """Instructions, a blank line, 'About me:', the text, a blank line, 'Analysis:'."""
    return F.concat(F.lit(instructions + "\n\n" + USER_PREFIX), normalize_text(text), F.lit(PLAIN_SUFFIX))


def chat_messages(text, instructions: str = INSTRUCTIONS) -> Column:
    """A system message with the instructions and a user message with the text."""
    return F.array(
        F.struct(F.lit("system").alias("role"), F.lit(instructions).alias("content")),
        F.struct(F.lit("user").alias("role"), F.concat(F.lit(USER_PREFIX), normalize_text(text)).alias("content")),
    )


# Declared chat templates: how each family lays out a turn and opens the
# assistant's turn. The harmony layout gives system instructions to the
# developer role.
CHAT_TEMPLATES = {
    "instruct": {
        "turn": ("<|im_start|>", "\n", "<|im_end|>\n"),
        "roles": {},
        "open": "<|im_start|>assistant\n",
    },
    "harmony": {
        "turn": ("<|start|>", "<|message|>", "<|end|>"),
        "roles": {"system": "developer"},
        "open": "<|start|>assistant",
    },
}


def render_chat(messages, family: str) -> Column:
    """One prompt string in the family's chat format, ending with an open assistant turn."""
    tpl = CHAT_TEMPLATES[family]
    start, sep, end = tpl["turn"]
    msgs = F.col(messages) if isinstance(messages, str) else messages

    def role_of(m):
        r = m["role"]
        for src, dst in tpl["roles"].items():
            r = F.when(m["role"] == src, F.lit(dst)).otherwise(r)
        return r

    turns = F.transform(msgs, lambda m: F.concat(F.lit(start), role_of(m), F.lit(sep), m["content"], F.lit(end)))
    return F.concat(F.array_join(turns, ""), F.lit(tpl["open"]))
