"""Labelled pages that the page model learns from.

These pages are made up, and each stands for a common way to build one.  What
lies in an element marked ``data-main`` is the article; what lies in one marked
``data-other`` within it isn't.  A page without any element is an article as a whole.
"""

_LONG = ("The river rose slowly through the night, and by the morning the lower fields were under "
         "water. People carried what they could to the church, where the baker had lit his oven. ")
_SHORT = "Boats were brought from the next village. "
_LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("news", "sport", "weather", "travel"))

LABELLED_PAGES = [
    f"""<html><body><header class="site-header"><a href="/">Daily Post</a><p>News since 1901</p></header>
<nav><ul>{_LINKS}</ul></nav><main data-main><article><h1>High water</h1><p>{_LONG}</p><p>{_SHORT}</p>
<h2>The next day</h2><p>{_LONG}</p><ul><li>{_SHORT}</li><li>Bread was free.</li></ul></article></main>
<aside class="sidebar"><h3>Most read</h3><ul>{_LINKS}</ul><p>{_SHORT}</p></aside>
<footer><p>Copyright Daily Post</p>{_SHORT}</footer></body></html>""",
    f"""<html><body><div id="top" class="header"><div class="logo">Notes</div><div class="menu"><ul>{_LINKS}</ul></div></div>
<div class="cookie notice">We use cookies to improve this site. <button>Accept</button></div>
<div id="wrapper"><div class="post entry content" data-main><h2>High water</h2><p>{_LONG}</p><div>{_SHORT}</div>
<blockquote>{_SHORT}</blockquote><p>{_LONG}</p></div>
<div id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>{_LONG}</p></div>
<div class="comment"><p>{_SHORT}</p></div><form><label>Your comment</label><textarea></textarea></form></div></div>
<div class="footer bottom">{_SHORT}</div></body></html>""",
    f"""<html><body><header><h1>Daily Post</h1><p>{_SHORT}</p></header><nav class="navbar"><a href="/">Home</a></nav><div class="ad advert">{_SHORT}</div>
<article data-main><header><h1>High water</h1></header>{_LONG}<p>{_LONG}</p><div class="ad" data-other>{_SHORT}</div>
<p>{_SHORT}</p><p>{_LONG}</p><aside class="related" data-other><p>{_SHORT}</p><ul>{_LINKS}</ul></aside>
<table><tr><td>Monday</td><td>2.10 m</td></tr><tr><td>Tuesday</td><td>3.40 m</td></tr></table></article>
<section class="comments responses"><h2>Reader comments</h2><article class="comment"><p>{_LONG}</p></article>
<ol><li>{_LONG}</li><li>{_SHORT}</li></ol></section><footer>{_SHORT}</footer></body></html>""",
    f"""<html><body><header class="masthead"><h1>Notes</h1><p>{_SHORT}</p></header><div role="banner" class="banner promo">{_SHORT}</div><div class="notice alert warning"><p>{_LONG}</p></div>
<div class="breadcrumbs"><a href="/">Home</a></div><div class="page"><div class="story text body" data-main>
<h1>High water</h1><p>{_LONG}</p><p>{_LONG}</p><pre>{_SHORT}</pre><dl><dt>Level</dt><dd>{_SHORT}</dd></dl></div>
<div class="sidebar widget"><p>{_SHORT}</p></div><div class="newsletter subscribe signup"><form><p>{_SHORT}</p>
<button>Subscribe</button></form></div><div class="share social"><a href="/s">Share</a></div>
<div class="sponsored advertisement ads"><p>{_LONG}</p></div></div><footer class="legal copyright">
<ul>{_LINKS}</ul><p>{_SHORT}</p></footer></body></html>""",
    f"""<html><body><header><h1>Weather notes</h1><p>{_SHORT}</p></header><form class="search"><p>Search</p>
<select><option>All</option></select></form><section data-main><h2>High water</h2><p>{_LONG}</p><p>{_SHORT}</p>
<p>{_LONG}</p><figure><figcaption>{_SHORT}</figcaption></figure></section><aside><p>{_LONG}</p></aside>
<div class="popup modal consent gdpr"><p>{_LONG}</p></div><div class="discussion replies reply"><p>{_LONG}</p>
<p>{_SHORT}</p></div><footer><div><p>{_LONG}</p></div></footer></body></html>""",
    f"""<html><body data-main><h1>High water</h1><p>{_LONG}</p><p>{_SHORT}</p><p>{_LONG}</p></body></html>""",
    f"""<html><body><nav><ul>{_LINKS}</ul></nav><article data-main><h1>High water</h1><p>{_LONG}</p>
<ul><li>Boats</li><li>Bread</li><li>Blankets</li></ul><p>{_SHORT}</p></article><footer>{_SHORT}</footer></body></html>""",
    f"""<html><body><header><a href="/">Home</a></header><article data-main><h1>Notice</h1><p>{_SHORT}</p></article>
<aside>{_SHORT}</aside><footer>{_SHORT}</footer></body></html>""",
    f"""<html><body><article data-main><h2>Lists</h2><ol><li>{_SHORT}</li><li>Rope</li></ol><ul><li>{_SHORT}</li>
<li>Rope</li></ul><p>{_LONG}</p></article><form><p>{_SHORT}</p></form></body></html>""",
    _LONG,
    _SHORT,
]
