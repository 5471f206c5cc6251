-- include unordered_dishes_intent
