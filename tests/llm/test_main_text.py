import random

from tidings.llm.dom import parse_page
from tidings.llm.layouts import MAIN, training_page
from tidings.llm.main_text import PageModel, main_text


def test_unseen_layouts_and_odd_pages(spark):
    model, rng = PageModel(), random.Random(77)
    pages, want = [None, "", "<", "<!-- x", "<nav><a href=x>Home</a></nav>"], ["", "", None, "", ""]
    for _ in range(200):
        page = training_page(rng)
        want.append("\n".join(text.replace(MAIN, "") for _, text in parse_page(page).blocks if text[0] == MAIN))
        pages.append(page.replace(MAIN, ""))
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").selectExpr("*", "1 as text")
    got = {r.page_id: r.main for r in df.select("page_id", main_text(df, model=model).alias("main")).collect()}
    right = sum(got[i] == text for i, text in enumerate(want) if text is not None)
    assert right >= 0.97 * len(want) - 1
    assert got[0] == got[1] == ""
    assert df.limit(0).select(main_text(df, model=model)).count() == 0


def test_broken_markup():
    page = parse_page("<ul><li>a &amp; b<li>c<br>d <b>e</ul><script>x</p></script><p>one<p>two</div> more<td>&#233;&am")
    assert [text for _, text in page.blocks] == ["a & b", "c d e", "one", "two more", "é&am"]


#: A made-up article, in pages written by hand.
ARTICLE = ["Storm reaches the coast", "Rain fell over the coast on Monday. Ferries stayed in port until noon, the harbour office said.",
           "Trains ran late as well, and two roads near the river were closed."]
NAMES = ["post-content has-sidebar", "entry-content with-banner", "article no-comments", "content-with-sidebar", "story is-sponsored",
         "single post sidebar-right", "text hasSidebar", "layout-sidebar"]


def test_names_of_what_stands_beside_an_article_do_not_hide_it():
    head, *body = ARTICLE
    text = f"<h1>{head}</h1>" + "".join(f"<p>{x}</p>" for x in body)
    menu = "<li><a href='/'>Home</a></li><li><a href='/w'>Weather</a></li>"
    pages = [f"<body><nav><ul>{menu}</ul></nav><div class='wrap {names}'><div id=main class='{names}'>{text}</div></div>"
             "<div class='sidebar'><h3>Most read</h3><ul><li><a href='/a'>Ten best walks</a></li></ul></div><footer>Copyright</footer></body>" for names in NAMES]
    pages.append(f"<table><tr><td width=150><a href=/>Home</a><br><a href=/w>Weather</a><br><a href=/s>Sport</a></td><td>{text}</td></tr></table>")
    assert PageModel().texts(pages) == ["\n".join(ARTICLE)] * len(pages)
