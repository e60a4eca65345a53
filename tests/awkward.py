"""A small test archive made up mostly of edge cases. All sites, names and malformed pages are synthetic."""

from tests.support import TableBuilder

PORTAL, CATALOG, BOARD, LIBRARY, HOME = (
    f"https://{name}.example" for name in "portal catalog board library home".split()
)
CONTAINER_CLASSES = "c-list-bullets app-content-page app-coremedia-content-page"


def anchor(href, text="", classes=None):
    attributes = "".join(
        f' {name}="{value}"'
        for name, value in (("class", classes), ("href", href))
        if value is not None
    )
    return f"<a{attributes}>{text}</a>"


def box(tag, classes, content):
    return "" if content is None else f'<{tag} class="{classes}">{content}</{tag}>'


def paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def journal_card(href, name="Journal"):
    return box(
        "li", "x app-card-open", box("h3", "app-card-open__heading", anchor(href, name))
    )


def update(href, title, teaser=None, tag="article", classes="app-card-highlight"):
    link = anchor(href, title, "app-card-highlight__heading-link")
    return box(tag, classes, link + box("div", "app-card-highlight__text", teaser))


def journal_page(name, button_href=None, updates=(), links=()):
    updates_html = "".join(
        update(*args, tag="li", classes="c-list-bullets") for args in updates
    )
    return (
        box("h1", "app-journal-masthead__title", name)
        + f'<ul data-test="updates">{updates_html}</ul>'
        + (
            ""
            if button_href is None
            else f'<a data-test="view-all-updates-button" href="{button_href}">All</a>'
        )
        + "".join(map(anchor, links))
    )


def publication_card(href, title="Call", journal="Journal • Guest", *notes):
    header = anchor(href, box("span", "anchor-text", title), "anchor") + box(
        "p", "publication-text", journal
    )
    return box(
        "li",
        "publication",
        header + "".join(box("div", "text-s", note) for note in notes),
    )


def post(href, title="Post", deadline=None, summary=None, kind=None):
    return (
        (
            '<div class="callForPaperPostContainer"'
            + ("" if kind is None else f' data-callforpaper-type="{kind}"')
            + ">"
        )
        + box("div", "callForPaperPostTitle", anchor(href, title))
        + box("div", "callForPaperPostSummary", summary)
        + box("span", "callForPaperPostNominationDeadline", deadline)
        + "</div>"
    )


def library_item(href, title="Issue", rest=""):
    return box(
        "li", "search__item", box("h3", "meta__title", anchor(href, title)) + rest
    )


def build_site_tables():
    tables = TableBuilder()
    layouts = zip(
        ("portal", "catalog", "board", "library", "homepage"),
        (PORTAL, CATALOG, BOARD, LIBRARY, HOME),
    )
    for site_id, (layout, base_url) in enumerate(layouts, 1):
        tables.add("sites", site_id=site_id, layout=layout, base_url=base_url)
    return tables


def build_edge_case_tables():
    tables = build_site_tables()
    for add_rows in (
        _add_searches,
        _add_journals,
        _add_detail_pages,
        _add_watchlists,
        _add_catalogs,
        _add_boards,
        _add_libraries,
        _add_homepages,
        _add_misc_pages,
        _add_sheets,
        _add_settings,
    ):
        add_rows(tables)
    tables.rows["captures"] += tables.rows["captures"][::3]
    tables.rows["sheet_rows"] += tables.rows["sheet_rows"][::2]
    return tables


def _add_searches(tables):
    search = f"{PORTAL}/search?page="
    for start_url in (
        search,
        search,
        f"{search}1",
        None,
        f"{PORTAL}/none=",
        f"{PORTAL}/dead=",
        f"{PORTAL}/late=",
    ):
        tables.target("search", start_url, subject="physics")
    tables.target("search", search, site_id=99)
    hrefs = [
        "/j/1",
        f"{PORTAL}/j/2",
        "http://portal.example/j/2",
        None,
        "",
        "/j/3",
        "/j/1",
        "/j/unknown",
        "/j/5",
    ]
    tables.capture(
        f"{search}1",
        "".join(map(journal_card, hrefs)) + box("li", "app-card-open", "no heading"),
        "02-01",
    )
    for page_no in (*range(2, 10), 11, 13, 14, "01", "9" * 30):
        tables.capture(
            f"{search}{page_no}",
            journal_card("/j/1", f"Page {page_no}"),
            "04-01",
            status=503,
        )
    tables.capture(f"{search}10", journal_card("/j/4", "Tenth"), "04-01")
    tables.capture(f"{search}12", journal_card("/j/6", "Withdrawn"), "04-01")
    tables.capture(
        f"{search}12",
        f"<script>{journal_card('/j/6')}</script><!-- {journal_card('/j/6')} -->",
        "05-01",
    )
    tables.capture(f"{PORTAL}/dead=1", journal_card("/j/1"), "02-28 23:59")
    tables.capture(f"{PORTAL}/dead=1", None, "03-01")
    tables.capture(f"{PORTAL}/late=2", journal_card("/j/1"))


def _add_journals(tables):
    updates = [
        ("/c/a", "CFP: Gamma", "Submission Deadline: 3 July 2025 Guest Editors: Q"),
        ("/u/2", "Special issue Delta", "SUBMISSION DEADLINE: 1 Jan"),
        ("/u/3", "Call for papers Eps"),
        ("/u/4", "Society news", "Submission deadline: never"),
        (None, "xcfpx", "İİ SUBMISSION DEADLINE: 1 Jan. Submission deadline: 2 Feb"),
    ]
    tables.capture(
        f"{PORTAL}/j/1",
        journal_page(" One\xa0", "1/updates#top", updates, ["2", "./2", "1", "3"]),
        "02-01",
    )
    html = box("span", "app-journal-masthead__title", "Banner") + journal_page(
        "Two", "../u/./2?x", links=["/j/1"]
    )
    tables.capture(f"{PORTAL}/j/2", html, "02-01")
    tables.capture(
        f"{PORTAL}/j/3",
        box("div", "big app-journal-masthead__title", "")
        + journal_page(None, None, updates),
    )
    tables.capture(
        f"{PORTAL}/j/4",
        journal_page(None, "", updates[:1])
        + update("/c/self", "CFP on the page itself"),
    )
    tables.capture(
        f"{PORTAL}/j/5", journal_page("Five", "/nowhere", updates), status=404
    )
    tables.capture(
        f"{PORTAL}/j/6",
        journal_page("Six", "", links=["/j/1"]) + update("/c/six", "CFP six"),
        "02-01",
    )
    cards = [
        update(
            "/c/a",
            "Call for Papers: Alpha",
            "İ. Submissions due: 1 May 2026 Guest Editors: A. Submission deadline: x",
        ),
        update("/c/b", "Special Issue Beta"),
        update("/news", "Call  for papers", "Submission Deadline: 30 June: firm"),
        update("/c/a", "CFP Alpha again", "Submission deadline: May 2nd, 2026"),
        update(None, "CFP without href"),
        update("", "CFP with empty href", "submission deadline:"),
        update(f"{PORTAL}/c/b", "CFP absolute", "No term here"),
        update("/c/b#scope", "CFP with a fragment", ""),
        update(" ", "Blank href"),
        *(
            update(f"/c/{name}", f"CFP {name}")
            for name in ("labels", "long", "exact", "bare", "failed")
        ),
        '<article class="app-card-highlight">' + update("/c/inner", "CFP swallowed"),
    ]
    tables.capture(f"{PORTAL}/j/1/updates", "".join(cards), "04-20")
    for day, deadline in (
        ("01-05", "1 March 2026"),
        ("01-06", "March 1, 2026"),
        ("01-06", None),
        ("02-07", None),
    ):
        teaser = deadline and f"Submission deadline: {deadline}"
        tables.capture(
            f"{PORTAL}/j/1/updates",
            update("/c/a", "CFP Alpha", teaser),
            day,
            stored="05-01",
        )
    tables.capture(
        f"{PORTAL}/u/2?x",
        update("/c/b", "CFP Beta elsewhere", "Submissions due: 2025-06-30"),
        "02-01",
    )


def _add_detail_pages(tables):
    def add_page(name, html, **kwargs):
        tables.capture(f"{PORTAL}/c/{name}", html, **kwargs)

    text = "Submission <b>system</b> closes: 30 June 2025 Guest Editors: C"
    add_page(
        "a",
        box(
            "div",
            CONTAINER_CLASSES,
            paragraphs("Guest Editors: X", "Taken unchecked.", "", "Second."),
        ),
    )
    body = paragraphs("One.", "A Guest Editor: Z", "Two.", "Three.", "Four.")
    add_page(
        "b",
        box("ul", "c-list-bullets", "") + box("div", "app-page-content", text + body),
    )
    labels = paragraphs(
        "Section editor",
        "GUEST EDITOR",
        "plain",
        "guest editors",
        "x",
        "Submission deadline",
    )
    add_page(
        "labels",
        box("div", f" {CONTAINER_CLASSES}\t", labels)
        + box("div", "app-page-content", "No term"),
    )
    add_page("long", box("div", CONTAINER_CLASSES, paragraphs("𝛼" * 501, "short")))
    add_page(
        "exact",
        box("div", CONTAINER_CLASSES, paragraphs("a" * 250, "é" * 250, "", "z", "")),
    )
    add_page(
        "bare",
        box(
            "div",
            "app-content-page c-list-bullets app-coremedia-content-page",
            "no paragraph",
        ),
    )
    add_page(
        "failed",
        box("div", CONTAINER_CLASSES, paragraphs("An older answer")),
        fetched="02-01",
    )
    add_page("failed", None, status=200)
    for index, text in enumerate(
        ["a", "a<!-- other -->", "b", "a", "a", "<i>a</i>", "c"]
    ):
        add_page("busy", text, fetched=f"03-09 02:{index // 2 * 15:02}")
    add_page("busy", " c ", fetched="03-09 03:15")
    add_page("busy", "d", fetched="03-09 03:45:00.000001", status=500)
    add_page("busy", "c", fetched="03-10")


def _add_watchlists(tables):
    lines = [
        f"{PORTAL}/j/1",
        "",
        f" {PORTAL}/j/3\xa0",
        f"{PORTAL}/j/1",
        "junk",
        f"{PORTAL}/j/5",
        f"{PORTAL}/j/4",
    ]
    redirect_lines = [
        f"\N{BOM}{PORTAL}/j/1",
        f"{PORTAL}/old/0",
        f"{PORTAL}/j/1",
        f"{PORTAL}/loop/a",
        f"a\x0bb\x85c",
        f"{PORTAL}/new",
    ]
    for body in (
        "\n".join(lines),
        "\r\n".join(lines) + "\r\n",
        "\r".join(redirect_lines),
        None,
        "",
        " \n\t",
    ):
        target_id = tables.target("watchlist", f"{PORTAL}/j/2")
        tables.add(
            "watchlists",
            target_id=target_id,
            file_name=f"list-{target_id}.txt",
            body=body,
        )
    tables.target("watchlist", None)
    tables.add("watchlists", target_id=1, file_name="list-1.txt", body=f"{PORTAL}/j/6")


def _add_catalogs(tables):
    listing = f"{CATALOG}/calls"
    for start_url in (
        listing,
        listing,
        f"{CATALOG}/emptied",
        f"{CATALOG}/steady",
        f"{CATALOG}/missing",
        None,
    ):
        tables.target("catalog", start_url, site_id=2, subject="biology")
    cards = [
        publication_card(
            "/x",
            "Zeta",
            "Z • Guest • More",
            "Submission deadline: none",
            "Submission deadline: <strong>9 Sep 2025</strong>",
        ),
        publication_card(None, "Theta", "T", "Note: Submission window: opens: 1 Oct"),
        publication_card(
            "/long", None, None, "Submission deadline: <strong> </strong> 1 May 2026"
        ),
        publication_card("/bare", "", "•", "Before: Submission soon"),
        publication_card(
            "/plain",
            'Commas, "quotes", \\ and\r\nbreaks\r',
            "\\N",
            "submission: lower case",
        ),
        publication_card(f"{CATALOG}/x"),
        publication_card("/x"),
    ]
    for html, day, overrides in (
        (cards[0] + cards[2], "01-10 10:00", {}),
        (cards[2], "02-10 10:00", {"stored": "06-20"}),
        ("<p>No cards</p>", "02-11", {}),
        (cards[0], "03-10 10:59", {}),
        (cards[3], "03-11", {"status": 500}),
        ("".join(cards), "04-10 10:00", {}),
    ):
        tables.capture(listing, html, day, site_id=2, **overrides)
    for name, html, day, overrides in (
        ("emptied", cards[0], "01-01", {}),
        ("emptied", "", "05-01", {}),
        ("steady", cards[1] + cards[3], "01-01", {"status": 203}),
        ("steady", cards[1], "02-01", {"status": 203}),
        ("steady", cards[1] + "<!-- again -->", "05-01", {"status": 203}),
        ("x", box("div", "cfp-item", paragraphs("Too early")), "01-10 09:59", {}),
        (
            "x",
            box("div", "cfp-item", paragraphs("On the hour")),
            "01-10 11:00",
            {"stored": "06-25"},
        ),
        ("x", "Failed", "03-10 11:00", {"status": 500}),
        ("x", box("div", "cfp-item", paragraphs("Second")), "03-10 11:30", {}),
        (
            "x",
            box("div", "cfp-item", paragraphs("First, but late")),
            "03-10 11:01",
            {"stored": "06-01"},
        ),
        (
            "x",
            box(
                "div",
                "cfp-item",
                paragraphs("Guest editors: none", "Hello <b>big</b> world", "contact"),
            ),
            "05-10",
            {},
        ),
        (
            "long",
            paragraphs("Contact " + "y" * 600)
            + box("div", "cfp-item", paragraphs("x" * 501, "fits")),
            "04-10 10:00",
            {},
        ),
        ("bare", box("div", "cfp-item", "no paragraph"), "04-10 11:00:00.000001", {}),
        ("plain", paragraphs("No container"), "04-10 10:30", {"stored": "01-01"}),
    ):
        tables.capture(f"{CATALOG}/{name}", html, day, site_id=2, **overrides)


def _add_boards(tables):
    for name in ("posts", "posts", "blocked", "missing"):
        tables.target("board", f"{BOARD}/{name}", site_id=3)
    history = [
        ("01-10", "01-10", "1 Nov 2025"),
        ("03-10", "03-10", "November 1st, 2025"),
        ("02-10", "06-01", "2025-10-01"),
    ]
    for fetched, stored, deadline in history:
        tables.capture(
            f"{BOARD}/posts",
            post("/p/1", "CFP", "soon") + post("/p/1", "CFP", deadline),
            fetched,
            stored,
            site_id=3,
        )
    posts = [
        post("/p/1", "Topic <i>Eta</i> (CFP)", "1 Dec 2025", "Text", " Magazine "),
        box("div", "callForPaperPostContainer", ""),
        post(None, "No title", "", "", ""),
        post("", "R&amp;D at 100%", "31 June 2026"),
        post("/p/1", "ΛΟΡΜΕΣ İstanbul", "1 July 2025"),
        post("/p/2", "Special issue published", "30 June 2025"),
        post("/p/3", "call for papers", "2025-07-01"),
        post("/p/4", "Special issue on the same day", "July 1 2025"),
    ]
    tables.capture(f"{BOARD}/posts", "".join(posts), site_id=3)
    tables.capture(f"{BOARD}/blocked", posts[0], site_id=3, status=403)


def _add_libraries(tables):
    listing = f"{LIBRARY}/find?from={{}}"
    for start_url in (listing, f"{LIBRARY}/escaped", f"{LIBRARY}/empty"):
        tables.target("library", start_url, site_id=4)
    items = [
        library_item(
            "/toc/1",
            "Theta",
            "<br>" * 40
            + anchor("/j", "Journal J")
            + box("p", "volume-issue", "Volume 1"),
        ),
        library_item("", ""),
        library_item(None, "No href", anchor("/a", "first") + anchor("", "second")),
        '<LI CLASS=search__item><a href=/cover/><img alt="a > b"></a>'
        + library_item("//library.example/toc/3"),
    ]
    tables.capture(listing, items[0] * 9, "01-01", "06-30", site_id=4)
    tables.capture(listing, items[1] * 7, "02-01", site_id=4)
    tables.capture(listing, "".join(items), "04-01", site_id=4, status=999)
    tables.capture(
        f"{LIBRARY}/escaped", '<li class="search&#95;_item"></li>', site_id=4
    )
    tables.capture(
        f"{LIBRARY}/named", '<li class="search&lowbar;_item"></li>', site_id=4
    )
    tables.capture(f"{LIBRARY}/empty", items[0], "01-01", site_id=4)
    tables.capture(f"{LIBRARY}/empty", box("ul", "search__items", ""), site_id=4)
    tables.capture(f"{LIBRARY}/toc/3", "Contents", site_id=4)


def _add_homepages(tables):
    def issue_link(href, title):
        return anchor(href, title, "is-external")

    section = paragraphs(
        issue_link("https://e.example/1", "Iota") + " <em>Due: 1 Dec 2025</em>",
        "no link",
        issue_link(None, "Kappa"),
    )
    section += f"<p>unclosed <p>{issue_link('/2', 'Nested')}<em></em>"
    pages = {
        "full": (
            paragraphs(issue_link("/outside", "Submit"))
            + f'<div id="open+special+issues">{section}</div>',
            200,
        ),
        "failed": (f'<div id="open+special+issues">{section}</div>', 500),
        "other": (f'<div id="open special issues">{section}</div>', 200),
        "vacant": ('<div id="open+special+issues"/>' + section, 200),
    }
    for name, (html, status) in pages.items():
        tables.target("homepage", f"{HOME}/{name}", site_id=5)
        tables.capture(f"{HOME}/{name}", html, site_id=5, status=status)


def _add_misc_pages(tables):
    tables.target("unheard-of", f"{PORTAL}/chain/0")
    for step in range(11):
        tables.capture(
            f"{PORTAL}/chain/{step}",
            anchor(f"{step + 1}") + anchor("0") + anchor("mailto:a@b.example"),
        )
        tables.capture(
            f"{PORTAL}/old/{step}",
            None,
            redirect_to=f"{PORTAL}/old/{step + 1}" if step < 10 else f"{PORTAL}/j/1",
        )
    for source_path, target_path in (
        ("loop/a", "loop/b"),
        ("loop/b", "loop/a"),
        ("loop/in", "loop/a"),
        ("self", "self"),
        ("to/5", "j/5"),
        ("to/x", "x"),
    ):
        tables.capture(
            f"{PORTAL}/{source_path}",
            journal_page("Former address"),
            redirect_to=f"{PORTAL}/{target_path}",
        )
    tables.capture("/relative", anchor(" ../a#b "), elapsed_ms=None)
    tables.capture(
        f"{PORTAL}/with\xa0blank", '{"json": true}', elapsed_ms=20001, status=429
    )
    tables.capture(
        PORTAL,
        anchor("a") + anchor("?q") + anchor("#") + anchor("//h.example/a/../b"),
        elapsed_ms=20000,
    )
    tables.capture(
        "https://unknown.example/", update("/c/z", "CFP of an unknown site"), site_id=99
    )
    tables.capture(f"{PORTAL}/blank", " \n\x1c")
    markup = (
        "<!DOCTYPE html><P ID=a id=b class>one<br>two<!-- c --> \n <b> three </b></i>&lt;&#x41;&nbsp;<p/><p>a < b"
        "<pre> \n <p> \t </p></pre><style>p{}</style><script>'</p>'</script><div><p>inner</div> after"
    )
    tables.capture(f"{PORTAL}/markup", markup)
    article = f"<title> T </title>{box('div', 'ad', 'Buy <b>now</b>')}<h1>outside</h1><article><h1></h1>{markup}"
    menu = "<nav>" + anchor("1") + anchor(None) + anchor("") + "<footer>F"
    for page_id, html in enumerate([None, "", article, menu]):
        tables.add("pages", page_id=page_id, url="https://same.example", html=html)


def _add_sheets(tables):
    def row(link, title=None, deadline=None, **extra_fields):
        return {"link": link, "title": title, "deadline": deadline, **extra_fields}

    initial_rows = [
        row(
            f"{PORTAL}/c/a",
            "Call for Papers: Alpha",
            "1 May 2026",
            journal="Old name",
            summary="Old summary",
        ),
        row(" /p/1 ", "R&D (cfp) at 100%", "31 June 2025"),
        row("/p/1", "A later row of the same link", "x"),
        row(
            "No link",
            "Special issue published",
            "Prazo não encontrado na descrição inicial",
        ),
        row("/gone", "ΛΟΡΜΕΣ İstanbul", " \xa0", summary="Erro ao acessar o link"),
    ]
    tables.sheet(9, 1, "01-01", *initial_rows)
    tables.sheet(
        3,
        1,
        "02-01",
        row(f"{PORTAL}/c/a", "Título não encontrado", "1 May 2026"),
        initial_rows[1],
        row("/new", "no title"),
    )
    tables.sheet(4, 1, "02-01")
    tables.sheet(5, 1, "03-01", row("/p/1", "r&d (CFP) at 100%"))
    tables.sheet(77, None, None, row("/orphan", "CFP of a sheet that nobody knows"))
    deadlines = (
        "1st Jan. 2025|Feb 29, 2024|29 February 2025|2025-13-01|112 May 2025|5 May 20255|05/06/2025|May 2025|"
        "3 de maio de 2025|4\xa0JULY,\n2025|0 May 2025|Sept 5 2025|x2025-01-02y or 1 May 2024|1 May 0000|"
        "May 5 June 2025"
    )
    tables.sheet(
        6, 2, "01-01", *(row(None, None, deadline) for deadline in deadlines.split("|"))
    )
    chain = [
        row(f"/chain/{(n + step) * 7 % 13}", f"one two three four N{n}")
        for n in range(12)
        for step in (0, 1)
    ]
    base_title = "alpha beta gamma delta epsilon zeta eta theta"
    similar_titles = [
        f"CFP: {base_title}",
        f"{base_title.upper()}!",
        f"{base_title} iota",
        f"{base_title} kappa",
        f"{base_title} mu nu",
        f"{base_title} mu nu xi",
        "a b c",
        "a b c",
    ]
    tables.sheet(
        7,
        3,
        "01-01",
        *chain,
        *(
            row(f"/near/{n}", title, summary="alpha " * n)
            for n, title in enumerate(similar_titles)
        ),
    )


def _add_settings(tables):
    keyword_sets = [
        (
            ["special issue", "CFP", "cfp", "call for papers"],
            ["published"],
            False,
            True,
        ),
        (["call", "Call for", "r"], None, True, True),
        (["CFP", None, ""], [None, ""], False, False),
        (["%", ".*", "(cfp)", "r&d", "0%"], [], False, True),
        (
            ["λορμες", "i\N{COMBINING DOT ABOVE}stanbul", "alpha kappa", "one"],
            [],
            False,
            True,
        ),
        (None, ["cfp"], False, True),
        ([], [], False, False),
    ]
    for set_id, settings in enumerate(keyword_sets, 1):
        tables.add(
            "keyword_sets",
            set_id=set_id,
            **dict(zip(("terms", "blocked", "prefix_only", "ignore_case"), settings)),
        )
    item_selector = {"tag": "li", "class_token": "search__item"}
    rules = [
        ("library", item_selector, [{"tag": "A", "attr": "HREF"}], 2, "text", "none"),
        (
            "library",
            item_selector,
            [{"class_token": "meta__title"}, None],
            1,
            "Href",
            None,
        ),
        ("library", item_selector, [{"tag": "a"}], 0, "glued", "never"),
        ("library", item_selector, [], -5, "class", None),
        (
            "portal",
            {"class_exact": CONTAINER_CLASSES},
            [{"tag": "p", "attr_value": "ignored"}],
            3,
            "raw",
            None,
        ),
        (
            "portal",
            {"attr": "data-test", "attr_value": "updates"},
            [{"tag": "li"}, {"tag": "div"}],
            1,
            "glued",
            "",
        ),
        (
            "catalog",
            {"tag": "li", "class_token": "publication"},
            [{"tag": "strong"}],
            1,
            "text",
            None,
        ),
        ("board", {}, [], 1, "data-callforpaper-type", "No type"),
    ]
    for rule_id, settings in enumerate(rules, 1):
        rule = dict(
            zip(("layout", "card", "steps", "nth", "take", "fallback"), settings)
        )
        tables.add(
            "field_rules", rule_id=rule_id, field_name=f"field {rule_id}", **rule
        )
