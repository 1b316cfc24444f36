"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

| Module | Purpose |
|---|---|
| `sharding` | Equal-sized shards that can be rebalanced without moving most records |
| `url_rules` | URL pattern allowlists and blocklists |
| `html_text` | Layout-preserving extraction of visible text from HTML |
| `language` | Language identification |
| `quality` | Quality filters with adaptive thresholds per language and source |
| `jaccard` | Exact clustering of near-duplicate documents |
| `substrings` | Deduplication of long substrings that occur in earlier documents |
| `bpe` | Byte-level BPE encoding and decoding |
| `packing` | Fixed-length token sequence packing with little padding |
| `neighbours` | Approximate nearest neighbour search over embeddings |

Operators take a DataFrame and, unless documented otherwise, return its rows with columns added. An added column
replaces an input column of the same name, and other input columns never collide with intermediate columns.
"""
