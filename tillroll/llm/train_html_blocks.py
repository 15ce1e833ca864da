"""Train the block labeller on made-up pages: ``python -m tillroll.llm.train_html_blocks``.

The pages are invented here from common ways to build a site: semantic
elements or plain containers with telling class names, an article with
adverts, notices or comments in it or around it, and missing end tags.
"""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np

from tillroll.llm.html_blocks import FEATURES, Paths, block_features, blocks_of, label, lstm_step, sigmoid

HIDDEN = 16

#: Containers of text that isn't the article's: elements and names in use for them.
AROUND = {
    "menu": ("nav div ul", "menu main-nav navbar navigation breadcrumb toc links pagination"),
    "header": ("header div", "header top masthead site-header branding logo"),
    "footer": ("footer div", "footer site-footer bottom copyright legal colophon"),
    "side": ("aside div section", "sidebar side related recommended widget trending more-stories author-box"),
    "advert": ("div aside section p", "ad ads advert advertisement banner sponsored promo ad-slot"),
    "notice": ("div section p", "notice cookie cookie-banner consent alert gdpr popup modal warning"),
    "form": ("form div", "form search newsletter subscribe login signup contact"),
    "comments": ("section div ol", "comments comment-list reader-comments discussion replies responses disqus"),
    "share": ("div ul", "share social share-buttons follow"),
}
ARTICLE = ("article main div section", "article content post entry story article-body main-content text body post-content")


def pages(count: int, seed: int) -> list[tuple[str, list[bool]]]:
    """Made-up pages, and for each of their blocks whether it is main text."""
    r = random.Random(seed)
    syllables = ["".join(r.choices("abcdefghilmnoprstuvéäñ", k=r.randrange(2, 5))) for _ in range(300)]

    def say(low: int, high: int) -> str:
        words = ["".join(r.choices(syllables, k=r.randrange(1, 4))) for _ in range(r.randrange(low, high))]
        return " ".join(words).capitalize() + r.choice([".", ".", ".", "", "?", " &amp; co."])

    def opened(kinds: str, names: str, named: float) -> tuple[str, str]:
        tag = r.choice(kinds.split())
        telling = r.random() < named or tag in ("div", "section", "p", "ul", "ol")
        name = f' {r.choice(["class", "class", "id"])}="{r.choice(names.split())}"' if telling else ""
        return f"<{tag}{name}>", f"</{tag}>"

    def page() -> tuple[str, list[bool]]:
        out, truth = [], []

        def put(tag: str, text: str, main: bool, end: bool = True) -> None:
            out.append(f"<{tag}>{text}" + (f"</{tag.split()[0]}>" if end else ""))
            truth.append(main)

        def around(kind: str) -> None:
            start, end = opened(*AROUND[kind], 0.5)
            out.append(start)
            if kind in ("menu", "share") or kind in ("side", "footer", "header") and r.random() < 0.4:
                out.append("<ul>")
                for _ in range(r.randrange(1, 9)):
                    put("li", f'<a href="/x">{say(1, 4)}</a>', False)
                out.append("</ul>")
            elif kind == "comments":
                for _ in range(r.randrange(1, 6)):
                    box = r.choice(["div class=comment", "li", "article class=comment", "div"])
                    out.append(f"<{box}>")
                    if r.random() < 0.5:
                        put(r.choice(["h4", "div class=user", "p"]), say(1, 3), False)
                    put("p", say(3, 60), False)
                    out.append(f"</{box.split()[0]}>")
            elif start.startswith("<p") or r.random() < 0.5:
                out.append(say(2, 30))
                truth.append(False)
            else:
                for _ in range(r.randrange(1, 4)):
                    put(r.choice(["p", "p", "h3", "div", "button"] if kind == "form" else ["p", "p", "h3", "div"]), say(1, 25), False)
            out.append(end)

        def article() -> None:
            start, end = opened(*ARTICLE, 0.3)
            inner = opened("div section", ARTICLE[1], 1) if r.random() < 0.3 else ("", "")
            out.extend([start, inner[0]])
            if r.random() < 0.85:
                wrapped = r.random() < 0.2
                out.append("<header>" * wrapped)
                put("h1", say(2, 14), True)
                out.append("</header>" * wrapped)
            for _ in range(r.choice([1, 2, 3, 5, 8, 15] * 6 + [150])):
                kind = r.random()
                if kind < 0.7:
                    put("p", say(1, r.choice([3, 25, 120])), True, end=r.random() < 0.85)
                elif kind < 0.76:
                    put(r.choice(["h2", "h3"]), say(1, 8), True)
                elif kind < 0.82:
                    out.append(listed := r.choice(["<ul>", "<ol>"]))
                    for _ in range(r.randrange(1, 6)):
                        put("li", say(1, 20), True)
                    out.append(listed.replace("<", "</"))
                elif kind < 0.88:
                    put(r.choice(["blockquote", "pre", "td", "figcaption", "div"]), say(2, 40), True)
                elif kind < 0.93:
                    put("p", f"<b>{say(2, 60)}<br>", True, end=False)
                else:
                    out.append("</p>")
                    around(r.choice(["advert", "notice", "share", "side", "form"]))
            if r.random() < 0.15:
                around("comments")
            out.extend([inner[1], end])

        for kind in ("notice", "header", "menu", "advert", "side", "form"):
            if r.random() < (0.7 if kind == "menu" else 0.35):
                around(kind)
        article()
        for kind in ("share", "advert", "comments", "side", "form", "notice", "menu", "footer"):
            if r.random() < (0.8 if kind == "footer" else 0.3):
                around(kind)
        return "<html><body>" + "".join(out) + "</body></html>", truth

    return [page() for _ in range(count)]


def prepare(made: list[tuple[str, list[bool]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and labels of all blocks, and the bounds of the pages; checks that blocks and labels agree."""
    paths = Paths()
    split = [blocks_of(page, paths) for page, _ in made]
    if bad := [page for own, (page, truth) in zip(split, made, strict=True) if len(own) != len(truth)]:
        raise ValueError(f"{len(bad)} pages have other blocks than planned, such as {bad[0][:2000]}")
    truth = np.array([t for _, own in made for t in own], dtype=np.float32)
    bounds = np.concatenate(([0], np.cumsum([len(own) for own in split])))
    return block_features([b for own in split for b in own], paths), truth, bounds


def slopes(x: np.ndarray, y: np.ndarray, there: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradient of the log loss for pages (time, page, feature), by back-propagation through time."""
    size, steps = HIDDEN, len(x)
    x = np.concatenate([x, np.ones((*x.shape[:2], 1), dtype=np.float32)], axis=2)
    score, passes = np.full(y.shape, w["bias"][0]), {}
    for way in ("forward", "backward"):
        gates, log = x @ w[f"{way}_in"], {}
        seen = cell = np.zeros((x.shape[1], size), dtype=np.float32)
        for t in range(steps) if way == "forward" else range(steps - 1, -1, -1):
            new_seen, new_cell, *parts = lstm_step(gates[t] + seen @ w[f"{way}_again"], cell)
            log[t] = (seen, cell, new_seen, new_cell, *parts)
            seen, cell = new_seen * there[t][:, None], new_cell * there[t][:, None]
            score[t] += seen @ w[f"{way}_out"]
        passes[way] = log
    wrong = (sigmoid(score) - y) * there / there.sum()
    out = {name: np.zeros_like(v) for name, v in w.items()}
    out["bias"][0] = wrong.sum()
    for way, log in passes.items():
        later_seen = later_cell = np.zeros((x.shape[1], size), dtype=np.float32)
        for t in reversed(log):
            seen, cell, new_seen, new_cell, i, f, o, new = log[t]
            out[f"{way}_out"] += (new_seen * there[t][:, None]).T @ wrong[t]
            d_seen = (later_seen + wrong[t][:, None] * w[f"{way}_out"]) * there[t][:, None]
            bent = np.tanh(new_cell)
            d_cell = later_cell * there[t][:, None] + d_seen * o * (1 - bent**2)
            d_gates = np.hstack([d_cell * new * i * (1 - i), d_cell * cell * f * (1 - f), d_seen * bent * o * (1 - o), d_cell * i * (1 - new**2)])
            out[f"{way}_in"] += x[t].T @ d_gates
            out[f"{way}_again"] += seen.T @ d_gates
            later_seen, later_cell = d_gates @ w[f"{way}_again"].T, d_cell * f
    return out


def train(count: int = 5000, rounds: int = 16, seed: int = 1) -> dict[str, np.ndarray]:
    """Fit the network with Adam on ``count`` pages."""
    features, truth, bounds = prepare(pages(count, seed))
    r = np.random.default_rng(seed)
    w = {"bias": np.zeros(1)}
    for way in ("forward", "backward"):
        w[f"{way}_in"] = r.normal(size=(FEATURES + 1, 4 * HIDDEN)) * 0.08
        w[f"{way}_again"] = r.normal(size=(HIDDEN, 4 * HIDDEN)) * 0.2
        w[f"{way}_out"] = r.normal(size=HIDDEN) * 0.2
    w = {name: v.astype(np.float32) for name, v in w.items()}
    first, second, k = {n: 0 * v for n, v in w.items()}, {n: 0 * v for n, v in w.items()}, 0
    by_length = np.argsort(np.diff(bounds), kind="stable")
    batches = [by_length[a : a + 50] for a in range(0, count, 50)]
    for turn in range(rounds):
        for b in r.permutation(len(batches)):
            own = batches[b]
            size = np.diff(bounds)[own]
            x = np.zeros((size.max(), len(own), FEATURES), dtype=np.float32)
            y, there = np.zeros(x.shape[:2], dtype=np.float32), np.zeros(x.shape[:2], dtype=np.float32)
            for n, p in enumerate(own):
                x[: size[n], n], y[: size[n], n] = features[bounds[p] : bounds[p + 1]], truth[bounds[p] : bounds[p + 1]]
                there[: size[n], n] = 1
            k += 1
            for name, slope in slopes(x, y, there, w).items():
                slope = np.clip(slope, -1, 1)
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                step = 0.01 * (1 - turn / rounds) * first[name] / (1 - 0.9**k)
                w[name] = w[name] - step / (np.sqrt(second[name] / (1 - 0.99**k)) + 1e-8)
    return w


def accuracy(weights: dict[str, np.ndarray], count: int = 500, seed: int = 99) -> float:
    """Share of blocks of unseen made-up pages that are labelled right."""
    features, truth, bounds = prepare(pages(count, seed))
    return float(((label(features, bounds, weights) >= 0.5) == truth).mean())


if __name__ == "__main__":
    fitted = train()
    print(f"accuracy on unseen pages: {accuracy(fitted):.4f}")
    np.savez_compressed(Path(__file__).with_name("html_blocks.npz"), **{n: v.astype(np.float16) for n, v in fitted.items()})
