"""Synthetic websites with random layouts, random class names and known article content."""

import random


def make_random_sentence(rng, num_words):
    return (
        " ".join(
            "".join(rng.choices("abcdeéfghi", k=rng.randint(2, 8)))
            for _ in range(num_words)
        )
        + "."
    )


def generate_random_site(seed, num_pages):
    """Yield the HTML and expected article text blocks for each page of a random site."""
    rng = random.Random(seed)
    use_classes = rng.random() < 0.7

    def make_element(*tags):
        tag = rng.choice(tags)
        class_attr = f" class='{''.join(rng.choices('qwxyz', k=5))}'" * use_classes
        return f"<{tag}{class_attr}>{{}}</{tag}>"

    def maybe_include(markup, fallback=""):
        return markup if rng.random() < 0.5 else fallback

    def wrap_in_div(content):
        return make_element("div").format(content)

    paragraph = rng.choice(
        ["<p>{}</p>"] * 4 + [make_element("div"), wrap_in_div("<p>{}</p>")]
    )
    author = rng.choice(["<b>{0}</b>", "<h4>{0}</h4>", "<div>{0}</div>"])
    comment = rng.choice(
        [
            make_element("div", "li", "article").format(f"{author}<p>{{1}}</p>"),
            "<p>{1}</p>",
        ]
    )
    thread = wrap_in_div(
        maybe_include("<h3>{count} comments</h3>")
        + ("<ul>{comments}</ul>" if "<li" in comment else "{comments}")
    )
    section = make_element("div", "section")
    ad_slot = maybe_include(wrap_in_div("{rotating}"))
    body = maybe_include(
        section.format("{first}") + ad_slot + section.format("{second}"),
        f"{{first}}{ad_slot}{{second}}",
    )
    heading = rng.choice(["<h1>{title}</h1>"] * 3 + ["<h2>{title}</h2>", ""])
    inner_thread = (
        maybe_include(thread) if "comments<" in thread or "{0}" in comment else ""
    )
    article = make_element("div", "article", "section").format(
        heading + maybe_include(wrap_in_div(body), body) + inner_thread
    )
    main_column = maybe_include(make_element("div", "main"), "{}").format(
        article + ("" if inner_thread else maybe_include(thread))
    )
    sidebar = maybe_include(
        wrap_in_div("<p>{about}</p>{links}" + maybe_include("<p>{teaser}</p>"))
    )
    columns = maybe_include(make_element("div"), "{}").format(
        maybe_include(sidebar + main_column, main_column + sidebar)
    )
    header = wrap_in_div("{links}") + maybe_include(wrap_in_div("{notice}"))
    layout = maybe_include(make_element("div"), "{}").format(
        header + columns + wrap_in_div("{end}")
    )

    boilerplate = {
        name: make_random_sentence(rng, rng.randint(8, 60))
        for name in ("about", "notice", "end")
    }
    ads = [make_random_sentence(rng, 14) for _ in range(3)]
    for _ in range(num_pages):
        title = make_random_sentence(rng, 6)
        paragraphs = [
            make_random_sentence(rng, rng.randint(4, 70))
            for _ in range(rng.randint(2, 9))
        ]
        comments = [
            comment.format(
                make_random_sentence(rng, 2),
                make_random_sentence(rng, rng.randint(8, 60)),
            )
            for _ in range(12)
        ]
        comments = comments[: rng.randint(0, 12)]
        midpoint = len(paragraphs) // 2
        page = layout.format(
            title=title,
            first="".join(map(paragraph.format, paragraphs[:midpoint])),
            second="".join(map(paragraph.format, paragraphs[midpoint:])),
            count=len(comments),
            comments="".join(comments),
            links=f"<ul>{''.join(f'<li><a href=x>{make_random_sentence(rng, 3)}</a></li>' for _ in range(6))}</ul>",
            rotating=rng.choice(ads),
            teaser=make_random_sentence(rng, 20),
            **boilerplate,
        )
        yield f"<title>{title} | Site</title><body>{page}</body>", [title] * bool(
            heading
        ) + paragraphs
