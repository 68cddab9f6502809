-- The summed art_cnt of each section, as columns of a select list.
sum(if(final_section = 'News', art_cnt, 0))::BIGINT AS news_articles,
sum(if(final_section = 'Business', art_cnt, 0))::BIGINT AS biz_articles,
sum(if(final_section = 'Life', art_cnt, 0))::BIGINT AS life_articles,
sum(if(final_section = 'Mindgames', art_cnt, 0))::BIGINT AS mg_articles,
sum(if(final_section = 'Opinion', art_cnt, 0))::BIGINT AS opinion_articles,
sum(if(final_section = 'Sport', art_cnt, 0))::BIGINT AS sport_articles,
sum(if(final_section = 'Comment', art_cnt, 0))::BIGINT AS comment_articles,
sum(if(final_section = 'Arts', art_cnt, 0))::BIGINT AS arts_articles,
sum(if(final_section = 'Culture', art_cnt, 0))::BIGINT AS culture_articles,
sum(if(final_section = 'Driving', art_cnt, 0))::BIGINT AS driving_articles,
sum(if(final_section = 'Home', art_cnt, 0))::BIGINT AS home_articles,
sum(if(final_section = 'Magazine', art_cnt, 0))::BIGINT AS magazine_articles,
sum(if(final_section = 'Money', art_cnt, 0))::BIGINT AS money_articles,
sum(if(final_section = 'News_review', art_cnt, 0))::BIGINT AS news_review_articles,
sum(if(final_section = 'Puzzles', art_cnt, 0))::BIGINT AS puzzles_articles,
sum(if(final_section = 'Register', art_cnt, 0))::BIGINT AS register_articles,
sum(if(final_section = 'Saturday_review', art_cnt, 0))::BIGINT AS sat_review_articles,
sum(if(final_section = 'Style', art_cnt, 0))::BIGINT AS style_articles,
sum(if(final_section = 'The_game', art_cnt, 0))::BIGINT AS the_game_articles,
sum(if(final_section = 'Plus', art_cnt, 0))::BIGINT AS plus_articles,
sum(if(final_section = 'Pullout', art_cnt, 0))::BIGINT AS pullout_articles,
sum(if(final_section = 'Weekend', art_cnt, 0))::BIGINT AS weekend_articles,
sum(if(final_section = 'World', art_cnt, 0))::BIGINT AS world_articles,
sum(if(final_section = 'Travel', art_cnt, 0))::BIGINT AS travel_articles,
sum(if(final_section = 'Scotland', art_cnt, 0))::BIGINT AS scotland_articles,
sum(if(final_section = 'Ireland', art_cnt, 0))::BIGINT AS ireland_articles,
sum(if(final_section = 'Law', art_cnt, 0))::BIGINT AS law_articles,
sum(if(final_section = 'Other', art_cnt, 0))::BIGINT AS other_articles
