"""Synthetic seed sentences used to train the deadline classifier alongside the pages saved by users.

They bootstrap the model when few pages have been saved, and cover languages and events that those pages may lack.
`{due}` is a placeholder for a submission deadline and `{other}` for any other date. To fix a misclassified phrase, add
it here.
"""

from itertools import cycle, product

SEED_SENTENCES = {
    "en": (
        "Submission deadline: {due}",
        "Deadline: {due}",
        "Submissions due: {due}",
        "Manuscripts due {due}",
        "Full papers are due on {due}",
        "Closing date: {due}",
        "Submissions close on {due}",
        "Paper submission: {due}",
        "Last day to submit: {due}",
        "The deadline for contributions is {due}",
        "The call is open until {due}",
        "Articles are accepted until {due}",
        "Please submit by {due}",
        "Send us your paper before {due}",
        "Manuscripts must be submitted by {due}",
        "Papers should be submitted by {due}",
        "All articles for this issue must be submitted by {due}",
        "Deadline for submissions: {due}",
        "Deadline for full papers: {due}",
        "Contributions should reach the editors no later than {due}",
        "Authors who wish to be published in this issue should submit a paper by {due}",
        "{due}: submission deadline",
        "Submission window: {other} to {due}",
        "Manuscripts can be submitted between {other} and {due}",
        "Submissions: {other} – {due}",
        "The submission deadline was extended from {other} to {due}",
        "Deadline: {other}, now extended to {due}",
        "Deadline moved from {other} to {due}",
        "Deadline: {due} (previously {other})",
        "Original deadline: {other}",
        "Extended deadline: {due}",
        "Posted on {other}",
        "Last updated {other}",
        "Submissions open on {other}",
        "Start of submissions: {other}",
        "Notification: {other}",
        "Authors will be notified of acceptance by {other}",
        "First decision: {other}",
        "Reviews due: {other}",
        "Review deadline: {other}",
        "Revised papers due: {other}",
        "Deadline for revisions: {other}",
        "Camera-ready papers due: {other}",
        "Submission of the final version: {other}",
        "Deadline for registration: {other}",
        "Early registration closes on {other}",
        "Publication: {other}",
        "The issue will appear in {other}",
        "Conference dates: {other}",
        "The conference takes place on {other}",
        "The workshop will be held on {other}",
        "Date of the event: {other}",
        "Annual symposium, {other}",
        "The journal was launched on {other}",
    ),
    "pt": (
        "Prazo de submissão: {due}",
        "Envie seu artigo até {due}",
        "Prazo prorrogado de {other} para {due}",
        "Abertura das submissões: {other}",
        "Notificação de aceitação: {other}",
        "Envio da versão final: {other}",
        "Publicação: {other}",
    ),
    "es": (
        "Fecha límite de envío: {due}",
        "Se reciben artículos hasta el {due}",
        "Inicio de la recepción: {other}",
        "Notificación de aceptación: {other}",
        "Plazo de la versión final: {other}",
        "Publicación: {other}",
    ),
    "fr": (
        "Date limite de soumission : {due}",
        "Les articles sont attendus avant le {due}",
        "Ouverture des soumissions : {other}",
        "Notification aux auteurs : {other}",
        "Remise de la version finale : {other}",
        "Parution : {other}",
    ),
    "de": (
        "Einreichungsfrist: {due}",
        "Einsendeschluss: {due}",
        "Beiträge bitte bis zum {due} einsenden",
        "Beginn der Einreichung: {other}",
        "Benachrichtigung: {other}",
        "Abgabe der Endfassung: {other}",
        "Veröffentlichung: {other}",
    ),
    "it": (
        "Scadenza per l'invio: {due}",
        "Inviare i contributi entro il {due}",
        "Notifica agli autori: {other}",
        "Pubblicazione: {other}",
    ),
    "nl": (
        "Uiterste inzenddatum: {due}",
        "Artikelen indienen kan tot {due}",
        "Bericht van acceptatie: {other}",
        "Publicatie: {other}",
    ),
    "sv": (
        "Sista dag för bidrag: {due}",
        "Skicka manus senast {due}",
        "Besked: {other}",
        "Publicering: {other}",
    ),
    "pl": (
        "Termin zgłoszeń: {due}",
        "Prace przyjmujemy do {due}",
        "Powiadomienie: {other}",
        "Publikacja: {other}",
    ),
    "ru": (
        "Срок подачи статей: {due}",
        "Статьи принимаются до {due}",
        "Уведомление: {other}",
        "Публикация: {other}",
    ),
    "tr": (
        "Son gönderim tarihi: {due}",
        "Kabul bildirimi: {other}",
        "Yayın tarihi: {other}",
    ),
    "zh": ("投稿截止日期：{due}", "录用通知：{other}", "出版日期：{other}"),
    "ja": ("投稿締切：{due}", "採録通知：{other}", "発行予定：{other}"),
}

# Every template is combined with every subject, so the model learns that the label depends on the subject rather than
# on the template or the call's topic.
SENTENCE_TEMPLATES = (
    "{matter}: {date}",
    "{matter} due: {date}",
    "{matter} deadline: {date}",
    "Deadline for {matter}: {date}",
    "The due date for {matter} is {date}",
    "{matter} must be received by {date}",
    "{matter} expected no later than {date}",
    "Please send {matter} before {date}",
    "{matter} can be uploaded until {date}",
    "{matter} on {topic} should be submitted by {date}",
    "The deadline for {matter} in the collection on {topic} is {date}",
)
SUBJECTS_BY_LABEL = {
    "due": "submission submissions papers manuscripts articles contributions abstracts proposals".split(),
    "other": (
        "reviews",
        "revisions",
        "revised manuscripts",
        "final versions",
        "proofs",
        "registration",
        "payment",
    ),
}
TOPICS = (
    "decision making",
    "open science",
    "publishing ethics",
    "event detection",
    "start-up finance",
    "climate",
)


def build_seed_sentences() -> list[str]:
    subjects = [
        (subject, f"{{{label}}}")
        for label, label_subjects in SUBJECTS_BY_LABEL.items()
        for subject in label_subjects
    ]
    generated = (
        template.format(matter=subject, topic=topic, date=placeholder)
        for ((subject, placeholder), template), topic in zip(
            product(subjects, SENTENCE_TEMPLATES), cycle(TOPICS)
        )
    )
    return [
        *(sentence for sentences in SEED_SENTENCES.values() for sentence in sentences),
        *generated,
    ]
