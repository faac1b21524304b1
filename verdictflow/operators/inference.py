"""Model inference on executors: one reply per prompt, batched, greedy, capped in new tokens.

A backend is a picklable factory ``make(spec) -> generate`` where
``generate(prompts, max_new_tokens, attempt)`` returns one string per prompt;
an adapter for a library unpacks that library's own output.

Generation runs in mapInPandas: Arrow batches reach the Python worker, are
re-cut to the model's batch size, and the backend is built once per worker
process and reused across tasks. Prompts and messages are built in Spark
before this step, so only the columns inference needs cross into Python.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from verdictflow.config import TAGS, ModelSpec

_BACKENDS: dict[tuple, Callable] = {}


def _cached_backend(key: tuple, factory, spec: ModelSpec):
    """The generator for `key`, built once per worker; a worker holds one model at a time."""
    if key not in _BACKENDS:
        _BACKENDS.clear()
        _BACKENDS[key] = factory(spec)
    return _BACKENDS[key]


def _payload(value):
    """A prompt string, or chat messages (Arrow gives a list of dicts or of tuples)."""
    if isinstance(value, str) or value is None:
        return value or ""
    out = []
    for m in value:
        if isinstance(m, dict):
            out.append({"role": m["role"], "content": m["content"]})
        else:
            out.append({"role": m[0], "content": m[1]})
    return out


def spread_for_inference(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """`df` dealt round-robin over `partitions` (by default the configured shuffle width),
    so inference, not the file layout, decides task sizes."""
    return df.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def batch_generate(df: DataFrame, spec: ModelSpec, factory, payload_col: str = "prompt", out_col: str = "raw_output",
                   attempt: int = 1, partitions: int | None = None, spread: bool = True) -> DataFrame:
    """Append `out_col`: one generated reply per row of `df`, from the model `spec`.

    The input is spread over `partitions` first, unless `spread` is false because
    the caller has done so.
    """
    spark = df.sparkSession
    from verdictflow.session import ship_package

    ship_package(spark)
    rows = spread_for_inference(df, partitions) if spread else df
    schema = StructType([*rows.schema.fields, StructField(out_col, StringType(), True)])
    batch_size = spec.batch_size
    max_new = spec.max_new_tokens

    key = (hashlib.sha256(cloudpickle.dumps(factory)).hexdigest(), repr(spec))  # every setting of both counts

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gen = _cached_backend(key, factory, spec)
        for pdf in batches:
            replies: list[str] = []
            payloads = [_payload(v) for v in pdf[payload_col].tolist()]
            for i in range(0, len(payloads), batch_size):
                chunk = payloads[i:i + batch_size]
                replies.extend(text or "" for text in gen(chunk, max_new, attempt))
            out = pdf.copy()
            out[out_col] = replies
            yield out

    return rows.mapInPandas(run, schema)


class StandInBackend:
    """A deterministic stand-in for a language model, for tests and dry runs.

    It reads the profile text out of the prompt, applies a few surface
    checks and answers in the shape real models use: a JSON verdict, some
    with chatter or a code fence around it, harmony models with an analysis
    channel in front. About one reply in `fail_every` (decided by a hash of
    the prompt and attempt) is cut short, so retries have work to do.
    """

    wants_messages = False

    def __init__(self, fail_every: int = 9):
        self.fail_every = fail_every

    def __call__(self, spec: ModelSpec):
        fail_every = self.fail_every

        def generate(prompts, max_new_tokens: int, attempt: int = 1):
            return [_stand_in_reply(p, spec, max_new_tokens, attempt, fail_every) for p in prompts]

        return generate


_CHECKS = (
    (TAGS[0], re.compile(r"@|\b[0-9]{2} years old\b|\bmy (wife|husband)\b", re.I)),
    (TAGS[1], re.compile(r"\b(prison|church|diagnosed|visa)\b", re.I)),
    (TAGS[2], re.compile(r"\b(idiot|stupid|trash|moron)\b", re.I)),
    (TAGS[3], re.compile(r"!!|\bi (has|am|have)\b|\bexperiance\b")),
)


def _stand_in_reply(payload, spec: ModelSpec, max_new_tokens: int, attempt: int, fail_every: int) -> str:
    if isinstance(payload, list):
        text = next((m["content"] for m in payload if m["role"] == "user"), "")
    else:
        text = payload
    marker = "About me:\n"
    text = text[text.rfind(marker) + len(marker):] if marker in text else text
    tags = [t for t, rx in _CHECKS if rx.search(text)]
    verdict = {
        "quality": "bad" if tags else "good",
        "reasoning": f"The text raises {', '.join(tags)}." if tags else "",
        "tags": tags,
        "improvement_points": [f"Address {t.replace('_', ' ')}." for t in tags][:3],
    }
    body = json.dumps(verdict)
    digest = int(hashlib.md5(f"{attempt}|{text}".encode("utf-8")).hexdigest(), 16)
    style = digest % 4
    if style == 1:
        body = "Here is my assessment:\n" + body
    elif style == 2:
        body = "```json\n" + body + "\n```"
    if fail_every and digest % fail_every == 0:
        body = body[: max(1, len(body) // 2)]
    if spec.is_harmony:
        body = "analysis Checking the text against the rubric.assistantfinal" + body
    # Greedy decoding stops at the token cap; one token is about four characters here.
    return body[: max_new_tokens * 4]


class TransformersBackend:
    """A Hugging Face `transformers` text-generation pipeline as a backend.

    Loaded lazily on the executor, once per worker. Batches are padded on the left, as
    decoder-only models need, and a tokenizer without a pad token pads with its
    end-of-sequence token, which the attention mask hides. Chat models receive their messages and the
    tokenizer's own chat template is applied. The library is not installed
    in every environment; building the backend fails clearly if it is absent.
    """

    wants_messages = True

    def __init__(self, token_env: str = "HF_TOKEN", **pipeline_options):
        self.token_env = token_env
        self.pipeline_options = pipeline_options

    def __call__(self, spec: ModelSpec):
        import os

        try:
            from transformers import AutoTokenizer, pipeline
        except ImportError as e:
            raise RuntimeError("the transformers backend needs the transformers package") from e
        options = {"device_map": spec.device_map or "auto", "torch_dtype": spec.torch_dtype or "auto",
                   **self.pipeline_options}
        quant = (spec.quantization or "none").lower()
        if quant in ("4bit", "8bit"):
            from transformers import BitsAndBytesConfig

            cfg = BitsAndBytesConfig(load_in_4bit=quant == "4bit", load_in_8bit=quant == "8bit")
            options.setdefault("model_kwargs", {})["quantization_config"] = cfg
        elif quant != "none":
            raise ValueError(f"model {spec.name}: quantization {spec.quantization!r} is not supported")
        token = os.environ.get(self.token_env)
        tokenizer = AutoTokenizer.from_pretrained(spec.model_id, padding_side="left", token=token)
        if tokenizer.pad_token is None:
            tokenizer.add_special_tokens({"pad_token": tokenizer.eos_token})
        pipe = pipeline("text-generation", model=spec.model_id, tokenizer=tokenizer, token=token, **options)

        def generate(prompts, max_new_tokens: int, attempt: int = 1):
            answers = pipe(prompts, batch_size=len(prompts), max_new_tokens=max_new_tokens, do_sample=False, return_full_text=False)
            return [candidates[0]["generated_text"] for candidates in answers]

        return generate


def prompt_payload(df: DataFrame, spec: ModelSpec, text_col: str = "about_me", rendered: bool = True,
                   instructions: str | None = None) -> DataFrame:
    """Add the `prompt` column for `spec`: plain prompt, rendered chat prompt, or messages.

    With `rendered` false, chat models get their messages (for backends that
    apply their own chat template); otherwise the declared template is used.
    """
    from verdictflow.functions.prompts import INSTRUCTIONS, chat_messages, plain_prompt, render_chat

    text, instructions = F.col(f"`{text_col}`"), instructions or INSTRUCTIONS
    if not spec.is_chat:
        return df.withColumn("prompt", plain_prompt(text, instructions))
    msgs = chat_messages(text, instructions)
    return df.withColumn("prompt", render_chat(msgs, spec.family) if rendered else msgs)
