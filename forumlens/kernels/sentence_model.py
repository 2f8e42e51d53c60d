"""Batch inference with a transformer sentence embedding model exported to ONNX."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_WINDOWS_PER_CALL = 32


def load(
    model: bytes, tokenizer_json: str, max_tokens: int
) -> Callable[[list[str]], np.ndarray]:
    """Return a function that embeds texts as unit vectors. The model's first output must be per-token embeddings."""
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model, options, providers=["CPUExecutionProvider"]
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def embed_tokens(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        return session.run(
            None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
        )[0]

    width = embed_tokens(np.zeros((1, 1), np.int64), np.ones((1, 1), np.int64)).shape[
        -1
    ]
    return lambda texts: mean_pool(
        split_into_windows(tokenizer, texts, max_tokens),
        embed_tokens,
        len(texts),
        width,
    )


def split_into_windows(
    tokenizer, texts: list[str], max_tokens: int
) -> list[tuple[int, list[int]]]:
    """Split each full text into consecutive windows of at most ``max_tokens``, as ``(text index, token ids)`` pairs."""
    tokenizer.no_padding()
    tokenizer.no_truncation()
    max_content_tokens = max_tokens - tokenizer.num_special_tokens_to_add(False)
    windows = []
    for text_index, text in enumerate(texts):
        encoding = tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(max_content_tokens)
        processed = tokenizer.post_process(encoding)
        windows.extend(
            (text_index, window.ids)
            for window in (processed, *processed.overflowing)
            if window.ids
        )
    return windows


def mean_pool(
    windows: list[tuple[int, list[int]]],
    embed_tokens: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_texts: int,
    width: int,
) -> np.ndarray:
    """Return each text's L2-normalized mean token embedding, or a zero vector if it has no tokens."""
    sums = np.zeros((n_texts, width))
    sorted_windows = sorted(windows, key=lambda window: len(window[1]))
    for start in range(0, len(sorted_windows), _WINDOWS_PER_CALL):
        text_indices, id_lists = zip(*sorted_windows[start : start + _WINDOWS_PER_CALL])
        mask = (
            np.arange(len(id_lists[-1]))
            < np.array([len(ids) for ids in id_lists])[:, None]
        )
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(id_lists)
        embeddings = embed_tokens(ids, mask.astype(np.int64))
        np.add.at(
            sums,
            list(text_indices),
            (embeddings * mask[:, :, None]).sum(axis=1, dtype=np.float64),
        )
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
