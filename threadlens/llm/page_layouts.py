"""Labelled page layouts for training the main-text extractor.

Each layout is a page skeleton, invented for this purpose.  ``data-main`` marks the elements
whose text is the article and ``data-other`` those inside them that are not.  ``{p}`` stands
for a paragraph, ``{s}`` for a few words and ``{l}`` for a link.
"""

LAYOUTS = [
    """<body><header><h2>{s}</h2></header><nav><ul><li>{l}</li><li>{l}</li><li>{l}</li></ul></nav>
    <article data-main><h1>{s}</h1><p>{p}</p><p>{p}</p><p>{p}</p><aside data-other><p>{s}</p>{l}</aside><p>{p}</p></article>
    <footer>&copy; {s}</footer></body>""",
    """<body><div class="menu">{l} {l} {l}</div><div class="cookie notice"><p>{s}</p><button>{s}</button></div>
    <main data-main><h1>{s}</h1><p>{p}</p><h2>{s}</h2><p>{p}</p><ul><li>{s}</li><li>{s}</li></ul><p>{p}</p></main>
    <section class="comments"><h3>{s}</h3><div class="comment"><p>{p}</p></div><div class="comment"><p>{p}</p></div></section>
    <div class="footer">{s} {l}</div></body>""",
    """<body><div id="header"><p>{s}</p></div><div class="sidebar"><h3>{s}</h3><p>{p}</p><ul><li>{l}</li><li>{l}</li></ul></div>
    <div id="content" data-main><h1>{s}</h1><p>{p}</p><blockquote>{p}</blockquote><p>{p}</p>
    <div class="ad" data-other>{p}</div><p>{p}</p></div><div class="related"><p>{l}</p><p>{l}</p></div></body>""",
    """<body><nav>{l} {l}</nav><div class="ad banner">{p}</div><div class="post" data-main><h1>{s}</h1><p>{p}</p><p>{s}</p><p>{p}</p>
    <form data-other><label>{s}</label><button>{s}</button></form></div><div id="comments"><ol><li><p>{p}</p></li><li><p>{p}</p></li></ol></div>
    <footer><p>{s}</p></footer></body>""",
    """<body><article data-main><header><h1>{s}</h1></header><p>{p}</p><pre>{p}</pre><table><tr><td>{s}</td><td>{s}</td></tr></table><p>{p}</p>
    <section class="comments" data-other><p>{p}</p><p>{s}</p></section><div class="share" data-other>{l} {l}</div></article>
    <aside><p>{p}</p></aside><footer>{s}</footer></body>""",
    """<body><div class="advert promo"><p>{p}</p></div><div class="notice warning"><p>{p}</p></div><form><p>{s}</p><label>{s}</label></form>
    <div data-main><h1>{s}</h1><p>{p}</p><p>{p}</p></div><div class="newsletter subscribe"><p>{p}</p></div></body>""",
    """<body><nav>{l} {l}</nav><div class="story" data-main><h1>{s}</h1><p>{p}</p><p>{p}</p></div>
    <div class="comments"><p>{p}</p><p>{p}</p></div><div class="footer">{s}</div></body>""",
    """<body><div class="entry" data-main><h1>{s}</h1><p>{p}</p><p>{s}</p></div><div class="comments"><h3>{s}</h3><p>{s}</p></div>
    <div class="ads"><p>{p}</p></div></body>""",
]
