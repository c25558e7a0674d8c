"""Full HTML pages modeled on common site layouts. All names and texts are synthetic.

Each page embeds the same article (the text blocks in ``ARTICLE``) in boilerplate text and links.
"""

from tests.llm.support import random_words, random_sentence

ARTICLE = [
    random_sentence(seed, n_words)
    for seed, n_words in enumerate((7, 60, 4, 38, 14), 20)
]

_PAGE_TEMPLATES = {
    "blog": """<body class="single postid-7"><a class="skip-link" href="#c">Skip to content</a>
        <div id="page" class="site"><header id="masthead">
        <p class="site-title">{short}</p>{links}</header><div id="primary"><main>
        <article class="hentry"><header class="entry-header">{title}</header>
        <div class="entry-content">{body}<div class="sharedaddy">{links}</div></div></article>
        <div id="comments"><ol class="comment-list"><li><article class="comment-body">
        <p>{other}</p></article></ol></div></main></div><div id="secondary" class="widget-area">
        <p>{other}</div>""",
    "newspaper": """<div class="top-bar">{links}</div>
        <div class="story">{title}<div class="story-body"><p>{0}</p><div class="advertisement">
        <p>{other}</p></div><h2>{1}</h2><p>{2}</p><p>{3}</p></div></div>
        <div class="related-stories"><h3>{short}</h3>{links}</div><div id="footer">{other}""",
    "manual": """<div class="wy-grid-for-nav"><nav class="wy-nav-side">{links}</nav>
        <section class="wy-nav-content-wrap"><div class="wy-nav-content">
        <div role="navigation">{links}</div><div role="main" class="document">
        <section>{title}{body}</section></div><footer><p>{other}</p></footer></div></section>
        </div>""",
    "wiki": """<div id="content" class="mw-body" role="main"><div id="siteNotice"><p>{other}</p>
        </div>{title}<div id="bodyContent"><div class="mw-parser-output">{body}</div>
        <div id="catlinks">{links}</div></div></div><div id="mw-navigation">
        <h2>{short}</h2>{links}</div>""",
    "grid": """<div class="navbar navbar-dark">{links}</div><div class="container">
        <div class="row"><div class="col-md-8">{title}{body}</div><div class="col-md-4 sidebar">
        <div class="card"><h5>{short}</h5><p>{other}</p></div></div></div></div>
        <div class="modal fade" role="dialog"><p>{other}</p></div>""",
    "utility classes": """<div class="flex min-h-screen">
        <header class="sticky top-0">{links}</header><div class="mx-auto max-w-2xl">
        <div class="prose">{title}{body}</div></div><aside class="w-64"><p>{other}</p></aside>
        <footer class="mt-8"><p>{other}</p></footer></div>""",
    "landmark roles": """<div role="banner"><p>{short}</p></div>
        <div role="navigation">{links}</div><div role="main">{title}{body}</div>
        <div role="complementary"><p>{other}</p></div><div role="contentinfo"><p>{other}</p>
        </div>""",
    "generated names": """<div id="root"><div class="css-1x9f2">
        <header class="css-8a">{links}</header><main class="css-77q">
        <div class="css-k3">{title}</div><div class="css-p0">{body}</div></main>
        <footer class="css-zz"><div>{other}</div></footer></div></div>
        <noscript>{short}</noscript>""",
    "components": """<app-root><app-header>{links}</app-header>
        <app-article>{title}{body}</app-article><app-comments><p>{other}</p><p>{other}</p>
        </app-comments><app-footer><p>{other}</p></app-footer></app-root>""",
    "newsletter": """<nav>{links}</nav>
        <article class="newsletter-post">{title}<div class="body markup"><p>{0}</p><h2>{1}</h2>
        <p>{2}</p><div class="subscribe-widget"><p>{other}</p><form><input>
        <button>Subscribe</button></form></div><p>{3}</p></div></article>""",
    "nested tables": """<center><table><tr><td colspan=2>{links}<tr><td width=150>{links}<td>
        <table><tr><td><font face=serif>{title}{body}</font></table></table><hr>
        <small>&copy; 1999</small>""",
    "teasers": """<header>{links}</header><main><article>{title}{body}</article>
        <section class="recommended"><h2>{short}</h2><article><h3><a href="/a">{short}</a></h3>
        <p>{other}</p></article><article><h3><a href="/b">{short}</a></h3><p>{other}</p>
        </article>""",
    "list and quotation": """<div class="breadcrumbs">{links}</div><article>{title}<p>{0}</p>
        <h2>{1}</h2><blockquote><p>{2}</p></blockquote><ol><li>{3}</li></ol>
        <footer>{links}</footer></article>""",
    "divisions": """<div id="menu">{links}</div><div id="content">{title}<div>{0}</div>
        <h3>{1}</h3><div>{2}</div><div>{3}</div></div><div id="copyright">{other}</div>""",
    "consent first": """<div id="gdpr-consent" class="overlay"><h2>{short}</h2><p>{other}</p>
        </div><div class="page"><div itemprop="articleBody">{title}{body}</div>
        <div class="pagination">{links}</div></div>""",
    "linked headings": """<nav>{links}</nav><article>{title}<p>{0}</p><h2>
        <a href="#part">{1}</a></h2><p>{2}</p><p>{3}</p></article><footer>{other}</footer>""",
    "linked sections": """<nav>{links}</nav><main><article>{title}<p>{0}</p><section><h2>
        <a href="#part">{1}</a></h2><p>{2}</p><p>{3}</p></section></article></main>""",
    "discussion": """<div class="header">{links}</div><div class="post">{title}{body}</div>
        <div id="discussion"><h3>{short}</h3><div class="reply"><p>{other}</p></div>
        <div class="reply"><p>{other}</p></div></div>""",
}

_HTML_FRAGMENTS = {
    "title": f"<h1>{ARTICLE[0]}</h1>",
    "body": "<p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(*ARTICLE[1:]),
    "links": f"<ul>{''.join(f'<li><a href=/{word}>{word}</a>' for word in random_words(30, 6))}</ul>",
    "short": random_sentence(31, 3),
    "other": random_sentence(32, 35),
}

SITE_PAGES = {
    name: page.format(*ARTICLE[1:], **_HTML_FRAGMENTS)
    for name, page in _PAGE_TEMPLATES.items()
}
