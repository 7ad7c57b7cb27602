SELECT line_id, tweet_hash, is_repost, hashtags, links FROM line_markup
