"""Encyclopedia article jobs: word bags and corpus statistics, TF-IDF, dispersion, regional terms,
near-duplicate and similar articles, frequent bigrams, smoothing, entities, link resolution and
the link graph (degrees, PageRank, components, neighbourhoods, triangles, place propagation),
plus the title word game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import geo
from tessera.functions.hashing import uniform
from tessera.operators import graph, ordering, text
from tessera.sources.tables import read_table, stored

# words removed before counting
STOP_WORDS = ["the", "of", "and", "a", "in", "to", "is", "was", "for", "on", "with", "by", "as", "at", "from"]


def _articles(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "articles", *cols)


def content_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namespace-0 pages that are not redirects."""
    return _articles(spark, data_dir, "page_id", "namespace", "redirect", "raw_text").filter(
        (F.col("namespace") == 0) & F.col("redirect").isNull()).select("page_id", "raw_text")


def drop_templates(text_: F.Column) -> F.Column:
    """Put a blank in place of every closed ``{{...}}``, whatever its depth.

    Each opening starts a new piece and its closing drops that piece; the text of templates that are
    never closed stays.
    """
    def step(open_pieces, part):
        rest = F.substring(part, F.lit(3), F.length(part))
        upper = F.slice(open_pieces, F.lit(1), F.size(open_pieces) - 1)
        grown = lambda pieces, more: F.concat(F.slice(pieces, F.lit(1), F.size(pieces) - 1), F.array(F.concat(F.element_at(pieces, -1), more)))
        return (F.when(part.startswith("{{"), F.concat(open_pieces, F.array(rest)))
                .when(part.startswith("}}") & (F.size(open_pieces) > 1), grown(upper, F.concat(F.lit(" "), rest)))
                .otherwise(grown(open_pieces, part)))

    return F.aggregate(F.split(text_, r"(?=\{\{|\}\})"), F.array(F.lit("")), step, lambda pieces: F.array_join(pieces, " "))


def clean_markup(raw: F.Column) -> F.Column:
    """Drop references, templates and category links; keep link labels."""
    t = F.regexp_replace(raw, r"(?s)<ref[^>]*/>|<ref[^>]*>.*?</ref>", " ")
    t = drop_templates(t)
    t = F.regexp_replace(t, r"\[\[Category:[^\]]*\]\]", " ")
    t = F.regexp_replace(t, r"\[\[[^\]|]*\|([^\]]*)\]\]", "$1")
    return F.regexp_replace(t, r"\[\[([^\]]*)\]\]", "$1")


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, pos, term) for every kept token, in text order."""
    a = content_articles(spark, data_dir)
    t = a.select("page_id", F.posexplode(text.tokens(clean_markup(F.col("raw_text")))).alias("pos", "term"))
    return t.filter(~F.col("term").isin(*STOP_WORDS))


def bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_bags(article_tokens(spark, data_dir), "page_id")


def article_word_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(bags(spark, data_dir).select("page_id", "term", "n", "doc_usages", "doc_terms", "doc_singletons"),
                  spark, "article_word_bags")


def corpus_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bags(spark, data_dir)
    terms = b.groupBy("term").agg(F.sum("n").alias("usages"), F.count(F.lit(1)).alias("n_docs"))
    total = terms.select(F.sum("usages")).scalar()
    ranked = ordering.number_rows(terms, [F.col("usages").desc(), F.col("term")], "rank")
    return ranked.select("term", "usages", "n_docs", (F.col("usages") / total).alias("rate"),
                         (F.col("usages") / total * F.lit(1e6)).alias("rate_ppm"), "rank")


def article_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bags(spark, data_dir)
    n_docs = b.select(F.count_distinct("page_id")).scalar()
    df = b.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    top = b.groupBy("page_id").agg(F.max("n").alias("_max"))
    j = b.join(df, "term").join(top, "page_id")
    tf = F.lit(0.5) + F.lit(0.5) * F.col("n") / F.col("_max")
    idf = F.log(n_docs / F.col("_df"))
    return j.select("page_id", "term", tf.alias("tf"), idf.alias("idf")).withColumn("tf_idf", F.col("tf") * F.col("idf"))


def term_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    a = content_articles(spark, data_dir).select(
        "page_id", F.regexp_extract("raw_text", r"\[\[Category:([^\]]*)\]\]", 1).alias("segment"),
        F.col("raw_text").rlike(r"\[\[Category:[^\]]*\]\]").alias("_has"))
    seg = a.filter("_has").select("page_id", "segment")
    b = bags(spark, data_dir).select("page_id", "term", "n").join(seg, "page_id")
    ts = b.groupBy("term", "segment").agg(F.sum("n").alias("c"))
    seg_tot = ts.groupBy("segment").agg(F.sum("c").alias("_seg"))
    total = seg_tot.select(F.sum("_seg")).scalar()
    k = seg_tot.count()
    term_tot = ts.groupBy("term").agg(F.sum("c").alias("usages"))
    j = ts.join(seg_tot, "segment").join(term_tot, "term")
    v = F.col("c") / F.col("_seg")
    o = F.col("c") / F.col("usages")
    s = F.col("_seg") / total
    agg = j.groupBy("term").agg(
        F.first("usages").alias("usages"), F.count(F.lit(1)).alias("range"),
        F.sum(v).alias("_s1"), F.sum(v * v).alias("_s2"),
        F.sum(F.abs(o - s)).alias("_dev"), F.sum(s).alias("_sp"))
    mean = F.col("_s1") / k
    sd = F.sqrt(F.greatest(F.lit(0.0), F.col("_s2") / k - mean * mean))
    d = F.lit(1.0) - (sd / mean) / F.lit(max(k - 1, 1) ** 0.5)
    return agg.select("term", "usages", "range", (F.when(F.lit(k) >= 2, d)).alias("juilland_d"),
                      (F.lit(0.5) * (F.col("_dev") + F.lit(1.0) - F.col("_sp"))).alias("dp"))


def regional_terms(spark: SparkSession, data_dir: str, zoom: int = 5, min_count: int = 5, k: int = 10) -> DataFrame:
    places = read_table(spark, data_dir, "article_places", "page_id", "longitude", "latitude").select(
        "page_id", geo.point_quadkey(F.col("longitude"), F.col("latitude"), zoom).alias("quadkey"))
    b = bags(spark, data_dir).select("page_id", "term", "n").join(places, "page_id")
    c = b.groupBy("term", "quadkey").agg(F.sum("n").alias("n"))
    ct = c.groupBy("term").agg(F.sum("n").alias("_ct"))
    cg = c.groupBy("quadkey").agg(F.sum("n").alias("_cg"))
    total = cg.select(F.sum("_cg")).scalar()
    pmi = F.log((F.col("n") / total) / ((F.col("_ct") / total) * (F.col("_cg") / total)))
    scored = c.filter(F.col("n") >= min_count).join(ct, "term").join(cg, "quadkey").withColumn("pmi", pmi)
    top = ordering.top_k_per_group(scored, ["quadkey"], [F.col("pmi").desc(), F.col("term")], k)
    return top.select("quadkey", F.col("rank").cast("int"), "term", "n", "pmi")


def term_sets(spark: SparkSession, data_dir: str, min_terms: int = 5) -> DataFrame:
    b = bags(spark, data_dir)
    return b.filter(F.col("doc_terms") >= min_terms).select("page_id", "term")


def near_duplicate_articles(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    sets = term_sets(spark, data_dir).checkpoint()
    pairs = text.jaccard_join(sets, "page_id", "term", threshold)
    return pairs.select(F.col("doc_a").alias("page_a"), F.col("doc_b").alias("page_b"), "n_shared", "jaccard")


def similar_articles_approx(spark: SparkSession, data_dir: str, threshold: float = 0.5, bands: int = 30,
                            rows: int = 4) -> DataFrame:
    """MinHash banding with exact verification: with 30 bands of 4 rows a pair at Jaccard 0.6 is a
    candidate with probability 1 - (1 - 0.6^4)^30 > 0.98, and at 0.8 with probability > 0.9999."""
    sets = term_sets(spark, data_dir).checkpoint()
    cand = text.minhash_candidates(sets, "page_id", "term", bands, rows, threshold)
    verified = text.set_overlaps(cand, sets, "page_id", "term").filter(F.col("jaccard") >= threshold)
    return verified.select(F.col("doc_a").alias("page_a"), F.col("doc_b").alias("page_b"), "n_shared", "jaccard")


def frequent_bigrams_approx(spark: SparkSession, data_dir: str, share: float = 0.0005) -> DataFrame:
    t = article_tokens(spark, data_dir)
    w = Window.partitionBy("page_id").orderBy("pos")
    bigrams = (t.withColumn("second", F.lead("term").over(w)).filter(F.col("second").isNotNull())
               .select(F.concat_ws(" ", "term", "second").alias("bigram"))).checkpoint()
    heavy = text.count_min_heavy(bigrams, "bigram", eps=share, delta=0.01, threshold_share=share)
    parts = F.split("bigram", " ")
    return heavy.select(F.get(parts, 0).alias("first"), F.get(parts, 1).alias("second"), "approx_n")


def good_turing_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bags(spark, data_dir)
    usages = F.col("doc_usages").cast("double")
    p_unseen = F.least(F.lit(0.5), F.greatest(F.lit(1.0) / usages, F.col("doc_singletons") / usages))
    return b.select("page_id", "term", ((F.lit(1.0) - p_unseen) * F.col("n") / usages).alias("p"),
                    p_unseen.alias("p_unseen"))


URL_PATTERN = r"https?://[^\s<>\]|\"]+"


def article_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _articles(spark, data_dir, "page_id", "raw_text")
    urls = F.regexp_extract_all("raw_text", F.lit(URL_PATTERN), 0)
    rest = F.regexp_replace("raw_text", URL_PATTERN, " ")
    year = r"(?<![\p{L}0-9])(?:1[0-9]{3}|20[0-9]{2})(?![\p{L}0-9])"
    hosts = F.transform(urls, lambda u: F.lower(F.regexp_extract(u, r"^https?://([^/:?#]*)", 1)))
    return a.select("page_id", F.size(urls).cast("bigint").alias("n_urls"),
                    F.regexp_count(rest, F.lit(year)).cast("bigint").alias("n_years"),
                    (F.regexp_count(rest, F.lit("[0-9]+")) - F.regexp_count(rest, F.lit(year))).cast("bigint")
                    .alias("n_numbers"),
                    F.size(F.array_distinct(hosts)).cast("bigint").alias("distinct_hosts"))


# --------------------------------------------------------------------------- links and graph

def _norm_title(t: F.Column) -> F.Column:
    """Underscores read as spaces and the first character upper-cased."""
    spaced = F.regexp_replace(t, "_", " ")
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.substring(spaced, 2, 1 << 30))


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _articles(spark, data_dir, "page_id", "title", "redirect", "raw_text")
    inner = F.regexp_extract_all("raw_text", F.lit(r"\[\[([^\]]*)\]\]"), 1)
    links = (a.select(F.col("page_id").alias("src_page_id"),
                      F.filter(F.transform(inner, lambda s: F.trim(F.substring_index(s, "|", 1))),
                               lambda t: ~t.startswith("Category:")).alias("_l"))
             .select("src_page_id", F.posexplode("_l").alias("_p", "target"))
             .select("src_page_id", (F.col("_p") + 1).cast("int").alias("link_no"), "target"))
    pages = a.select("page_id", "title", "redirect")
    exact = pages.groupBy("title").agg(F.min("page_id").alias("_id1"))
    normed = pages.groupBy(_norm_title(F.col("title")).alias("_nt")).agg(F.min("page_id").alias("_id2"))
    redirects = pages.filter(F.col("redirect").isNotNull()).select(F.col("page_id").alias("_hit"), "redirect")
    final = exact.select(F.col("title").alias("redirect"), F.col("_id1").alias("_id3"))
    j = (links.join(exact.withColumnRenamed("title", "target"), "target", "left")
         .withColumn("_nt", _norm_title(F.col("target")))
         .join(normed, "_nt", "left")
         .withColumn("_hit", F.coalesce("_id1", "_id2"))
         .withColumn("_tier", F.when(F.col("_id1").isNotNull(), 1).when(F.col("_id2").isNotNull(), 2))
         .join(redirects, "_hit", "left")
         .join(final, "redirect", "left"))
    dst = F.when(F.col("_id3").isNotNull(), F.col("_id3")).otherwise(F.col("_hit"))
    tier = F.when(F.col("_id3").isNotNull(), F.lit(3)).otherwise(F.col("_tier"))
    return j.select("src_page_id", "link_no", "target", dst.alias("dst_page_id"), tier.cast("int").alias("tier"))


def resolve_article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_links(spark, data_dir)


def link_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): article pages and distinct resolved links out of them."""
    nodes = content_articles(spark, data_dir).select(F.col("page_id").alias("node"))
    links = resolve_links(spark, data_dir).filter(F.col("dst_page_id").isNotNull())
    edges = (links.select(F.col("src_page_id").alias("src"), F.col("dst_page_id").alias("dst"))
             .filter(F.col("src") != F.col("dst")).distinct()
             .join(nodes.withColumnRenamed("node", "src"), "src", "left_semi"))
    return nodes, graph._cut(edges)


def article_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, edges = link_graph(spark, data_dir)
    outd = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    ind = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    g = (nodes.join(outd, "node", "left").join(ind, "node", "left")
         .select(F.col("node").alias("page_id"), F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                 F.coalesce("in_degree", F.lit(0)).alias("in_degree")))
    same = g.groupBy("out_degree").agg(F.count(F.lit(1)).alias("n_pages_same_out"))
    return g.join(same, "out_degree").select("page_id", "out_degree", "in_degree", "n_pages_same_out")


def article_edges(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes of the link graph and the links whose two ends are both nodes."""
    nodes, links = link_graph(spark, data_dir)
    return nodes, links.join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi").select("src", "dst")


def article_pagerank(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    nodes, edges = article_edges(spark, data_dir)
    return graph.pagerank(nodes, edges, rounds).select(F.col("node").alias("page_id"), "rank")


def undirected_article_edges(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    nodes, edges = article_edges(spark, data_dir)
    return nodes, graph.undirected(edges)


def article_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, pairs = undirected_article_edges(spark, data_dir)
    comp = graph.connected_components(nodes, pairs, "node")
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(size, "component").select(F.col("node").alias("page_id"), "component", "component_size")


def article_neighborhood(spark: SparkSession, data_dir: str, n_seeds: int = 10) -> DataFrame:
    _nodes, edges = article_edges(spark, data_dir)
    ind = edges.groupBy(F.col("dst").alias("seed")).agg(F.count(F.lit(1)).alias("_in"))
    seeds = ind.orderBy(F.col("_in").desc(), "seed").limit(n_seeds).select("seed")
    one = seeds.join(edges.withColumnRenamed("src", "seed"), "seed").select("seed", F.col("dst").alias("page_id"))
    two = one.join(edges.withColumnRenamed("src", "page_id"), "page_id").select("seed", F.col("dst").alias("page_id"))
    hops = (one.withColumn("hops", F.lit(1)).unionByName(two.withColumn("hops", F.lit(2)))
            .filter(F.col("page_id") != F.col("seed")))
    return hops.groupBy("seed", "page_id").agg(F.min("hops").cast("int").alias("hops"))


def linked_page_sample(spark: SparkSession, data_dir: str, rate: float = 0.1) -> DataFrame:
    """A tenth of the articles, chosen by a hash of their ids, all articles linked to or from them, and the links among these."""
    nodes, edges = article_edges(spark, data_dir)
    edges = graph._cut(edges)
    seeds = nodes.filter(uniform(F.col("node").cast("string")) < rate)
    out = edges.join(seeds.withColumnRenamed("node", "src"), "src", "left_semi").select(F.col("dst").alias("node"))
    into = edges.join(seeds.withColumnRenamed("node", "dst"), "dst", "left_semi").select(F.col("src").alias("node"))
    pages = graph._cut(seeds.unionByName(out).unionByName(into).distinct())
    links = (edges.join(pages.withColumnRenamed("node", "src"), "src", "left_semi").join(pages.withColumnRenamed("node", "dst"), "dst", "left_semi")
             .groupBy(F.col("src").alias("node")).agg(F.sort_array(F.collect_list("dst")).alias("links")))
    return pages.join(links, "node", "left").select(
        F.col("node").alias("page_id"), (uniform(F.col("node").cast("string")) < rate).alias("is_seed"),
        F.coalesce("links", F.array().cast("array<bigint>")).alias("links"))


def triangle_counts(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Triangles per node: edges oriented from lower to higher (degree, id), wedges closed by a join."""
    both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))
    deg = both.groupBy("u").agg(F.count(F.lit(1)).alias("_d"))
    ranked = (both.join(deg, "u").join(deg.select(F.col("u").alias("v"), F.col("_d").alias("_dv")), "v")
              .filter(F.struct("_d", "u") < F.struct("_dv", "v")).select("u", "v"))
    wedges = ranked.alias("x").join(ranked.alias("y"), F.col("x.u") == F.col("y.u")).filter(
        F.col("x.v") < F.col("y.v")).select(F.col("x.u").alias("p"), F.col("x.v").alias("q"), F.col("y.v").alias("r"))
    closing = both.select(F.col("u").alias("q"), F.col("v").alias("r"))
    tri = wedges.join(closing, ["q", "r"])
    per = (tri.select(F.explode(F.array("p", "q", "r")).alias("node"))
           .groupBy("node").agg(F.count(F.lit(1)).alias("triangles")))
    return (nodes.join(deg.withColumnRenamed("u", "node"), "node", "left").join(per, "node", "left")
            .select("node", F.coalesce("_d", F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def article_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, pairs = undirected_article_edges(spark, data_dir)
    t = triangle_counts(nodes, pairs)
    clustering = F.when(F.col("degree") >= 2,
                        2 * F.col("triangles") / (F.col("degree") * (F.col("degree") - 1)))
    return t.select(F.col("node").alias("page_id"), "degree", "triangles", clustering.alias("clustering"))


def propagate_article_places(spark: SparkSession, data_dir: str, rounds: int = 5, v: float = 4.0,
                             zoom: int = 3) -> DataFrame:
    nodes, pairs = undirected_article_edges(spark, data_dir)
    both = pairs.select(F.col("a").alias("node"), F.col("b").alias("nb")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("a").alias("nb")))
    places = read_table(spark, data_dir, "article_places", "page_id", "longitude", "latitude").select(
        F.col("page_id").alias("node"), geo.point_quadkey(F.col("longitude"), F.col("latitude"), zoom).alias("tile"))
    seed_dist = places.groupBy("node", "tile").agg(F.count(F.lit(1)).alias("_c"))
    seed_dist = seed_dist.withColumn("w", F.col("_c") / F.sum("_c").over(Window.partitionBy("node"))).drop("_c")
    seeds = seed_dist.select("node").distinct()
    dist = seed_dist
    for _ in range(rounds):
        spread = (both.join(dist.withColumnRenamed("node", "nb"), "nb")
                  .join(seeds, "node", "left_anti")
                  .groupBy("node", "tile").agg(F.sum("w").alias("w")))
        norm = spread.withColumn("w", F.col("w") / F.sum("w").over(Window.partitionBy("node")))
        kept = norm.filter(F.col("w") >= 1.0 / v)
        kept = kept.withColumn("w", F.col("w") / F.sum("w").over(Window.partitionBy("node")))
        dist = graph._cut(seed_dist.unionByName(kept))
    result = dist.join(seeds, "node", "left_anti")
    best = ordering.extreme_record(result, ["node"], "w", ["tile", "w"], largest=True, tie_break=[F.col("tile")])
    return best.select(F.col("node").alias("page_id"), F.col("tile").alias("best_tile"), F.col("w").alias("weight"))


# --------------------------------------------------------------------------- titles

CONSONANTS = "bcdfghjklmnpqrstvwxz"
PIG_LATIN_WORD = rf"(?U)\b([{CONSONANTS}]*)([\w']+)"


def pig_latin(title: F.Column) -> F.Column:
    heads = F.regexp_extract_all(title, F.lit(PIG_LATIN_WORD), 1)
    tails = F.regexp_extract_all(title, F.lit(PIG_LATIN_WORD), 2)
    words = F.transform(F.arrays_zip(heads.alias("h"), tails.alias("t")), lambda x: F.concat(
        x["t"], F.when(x["h"] == "", F.lit("w")).otherwise(x["h"]), F.lit("ay")))
    styled = F.transform(words, lambda w: F.when(w.rlike("^[A-Z]"), F.initcap(F.lower(w))).otherwise(F.lower(w)))
    return F.array_join(styled, " ")


def pig_latin_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _articles(spark, data_dir, "page_id", "title")
    return a.select("page_id", "title", pig_latin(F.col("title")).alias("rewritten"))


def article_additive_smoothing(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    """Add ``alpha`` to every vocabulary term of every article and renormalise:
    p = (n + alpha) / (doc_usages + alpha * V) for seen terms, and each unseen term gets
    p_unseen = alpha / (doc_usages + alpha * V); no dense article x vocabulary matrix is formed."""
    b = bags(spark, data_dir)
    vocab = b.select(F.count_distinct("term")).scalar()
    denom = F.col("doc_usages") + F.lit(alpha * vocab)
    return b.select("page_id", "term", "n", ((F.col("n") + alpha) / denom).alias("p"),
                    (F.lit(alpha) / denom).alias("p_unseen"), F.lit(vocab).cast("bigint").alias("vocabulary"))
